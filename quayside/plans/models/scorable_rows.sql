-- uses: coded_lists
-- The rows of every list that have no null or negative feature, with their features as a list x.
SELECT *, [pclass, title, sex, age, fare, embarked, beingalone]::DOUBLE[] AS x
FROM coded_lists
WHERE pclass >= 0 AND list_count([title, sex, age, fare, embarked, beingalone]) = 6
