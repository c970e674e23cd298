-- uses: feature_table
SELECT feature, code, count(*) AS passenger_count, count(survived) AS labelled_rows,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM feature_table
  UNPIVOT INCLUDE NULLS (code FOR feature IN (pclass, title, sex, age, fare, embarked, beingalone))
GROUP BY feature, code
