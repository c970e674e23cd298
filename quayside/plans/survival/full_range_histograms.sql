-- uses: equal_width_bucket
SELECT column_name, bucket,
       CASE WHEN bucket >= 1 THEN width * (bucket - 1) END AS lower_edge,
       CASE WHEN bucket BETWEEN 0 AND 20 THEN width * bucket END AS upper_edge,
       count(passengerid) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM (
  SELECT *, unnest(range(-1, 22)) AS bucket
  FROM (VALUES ('age', 5e0), ('fare', 7.5e0)) AS widths(column_name, width)
)
LEFT JOIN (
  SELECT passengerid, survived, unnest(['age', 'fare']) AS column_name,
         coalesce(unnest([age_bucket, fare_bucket]), -1) AS bucket
  FROM passengers JOIN equal_width_bucket USING (passengerid)
) USING (column_name, bucket)
GROUP BY column_name, bucket, width
