-- uses: fare_impute_median, fare_quartiles
SELECT *, (SELECT 1 + (fare_filled > q1)::INT + (fare_filled > q2)::INT + (fare_filled > q3)::INT
           FROM fare_quartiles) AS fare_level
FROM fare_impute_median
