SELECT cohort, count(passengerid) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM (VALUES ('alone'), ('accompanied')) AS cohorts(cohort)
LEFT JOIN passengers ON cohort = CASE WHEN sibsp = 0 AND parch = 0 THEN 'alone'
                                      WHEN sibsp::BIGINT + parch > 0 THEN 'accompanied' END
GROUP BY cohort
