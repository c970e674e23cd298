-- uses: most_frequent_value
SELECT passengerid, embarked_filled, embarked IS NULL AND embarked_filled IS NOT NULL AS imputed,
       list_position(['Q', 'C', 'S'], embarked_filled) AS port_code
FROM (
  SELECT *, coalesce(embarked, (SELECT embarked FROM most_frequent_value)) AS embarked_filled
  FROM passengers
)
