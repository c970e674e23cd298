-- uses: feature_table
SELECT passengerid, string_agg(name, ',' ORDER BY place) AS faults, count(*)::INTEGER AS fault_count
FROM (
  SELECT passengerid, unnest(range(8)) AS place,
         unnest(['survived', 'pclass', 'title', 'sex', 'age', 'fare', 'embarked', 'beingalone']) AS name,
         unnest([survived, pclass, title, sex, age, fare, embarked, beingalone]) AS code
  FROM feature_table
)
WHERE code IS NULL OR code < 0 OR (name = 'survived' AND code > 1)
GROUP BY passengerid
