SELECT embarked, sex, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM passengers
WHERE embarked IS NOT NULL
GROUP BY ALL
