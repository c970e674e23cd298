-- uses: merge_passenger_updates
SELECT pclass, sex, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM merge_passenger_updates
GROUP BY pclass, sex
