SELECT * EXCLUDE (changed_at, received_at)
FROM (SELECT * FROM passengers UNION ALL BY NAME SELECT * FROM passenger_updates)
QUALIFY row_number() OVER (
  PARTITION BY passengerid ORDER BY changed_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
