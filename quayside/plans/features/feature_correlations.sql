-- uses: feature_table
WITH cells AS (
  SELECT passengerid, unnest(range(8)) AS place,
         unnest(['survived', 'pclass', 'title', 'sex', 'age', 'fare', 'embarked', 'beingalone']) AS name,
         unnest([survived, pclass, title, sex, age, fare, embarked, beingalone]) AS code
  FROM feature_table
)
SELECT a.name AS column_a, b.name AS column_b, regr_count(a.code, b.code)::BIGINT AS pair_rows,
       nullif(corr(a.code, b.code), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.passengerid = b.passengerid AND a.place < b.place
GROUP BY ALL
