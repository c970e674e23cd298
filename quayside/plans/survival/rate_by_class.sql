SELECT pclass, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM passengers
GROUP BY ALL
