SELECT age IS NULL AS no_age, fare IS NULL AS no_fare, cabin IS NULL AS no_cabin,
       embarked IS NULL AS no_embarked, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM passengers
GROUP BY ALL
