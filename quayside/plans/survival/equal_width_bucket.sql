-- A bucket's number is the number of edges that the value has reached.
SELECT passengerid,
       CASE WHEN age IS NOT NULL THEN len([b FOR b IN range(21) IF age >= 5e0 * b]) END AS age_bucket,
       CASE WHEN fare IS NOT NULL THEN len([b FOR b IN range(21) IF fare >= 7.5e0 * b]) END AS fare_bucket
FROM passengers
