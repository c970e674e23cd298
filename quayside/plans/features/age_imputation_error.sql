-- uses: train_test_split
WITH known AS (
  SELECT side, age,
         trunc(median(age) FILTER (side = 'train') OVER (PARTITION BY pclass, sex)) AS class_and_sex,
         trunc(median(age) FILTER (side = 'train') OVER ()) AS overall
  FROM passengers JOIN train_test_split USING (passengerid)
  WHERE age IS NOT NULL AND pclass IN (1, 2, 3) AND sex IN ('male', 'female')
), checked AS (
  SELECT * FROM known UNPIVOT (fill FOR method IN (class_and_sex, overall)) WHERE side = 'test'
)
SELECT method, count(fill) AS checked_rows, avg(abs(age - fill)) AS mean_error_years,
       avg(list_bool_and([(age > e) = (fill > e) FOR e IN [14, 28, 42, 56]])::INTEGER)
         AS right_band_share
FROM (VALUES ('class_and_sex'), ('overall')) AS methods(method) LEFT JOIN checked USING (method)
GROUP BY method
