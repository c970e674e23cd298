-- uses: train_test_split
SELECT passengerid, survived, label
FROM passengers
LEFT JOIN (
  SELECT survived, row_number() OVER (ORDER BY count(*) DESC, survived::VARCHAR) - 1e0 AS label
  FROM passengers JOIN train_test_split USING (passengerid)
  WHERE side = 'train' AND survived IS NOT NULL
  GROUP BY survived
) USING (survived)
