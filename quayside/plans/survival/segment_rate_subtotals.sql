-- uses: feature_table
SELECT ['pclass,sex,age', 'pclass,sex', 'pclass,age', 'pclass', 'sex,age', 'sex', 'age', 'all']
         [grouping(pclass, sex, age) + 1] AS grouped_by,
       pclass, sex, age, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM feature_table
GROUP BY CUBE (pclass, sex, age)
HAVING count(*) > 0
