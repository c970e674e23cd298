-- uses: feature_table
SELECT passengerid, survived, [pclass, title, sex, age, fare, embarked, beingalone]::DOUBLE[] AS features
FROM feature_table
WHERE list_count([pclass, title, sex, age, fare, embarked, beingalone]) = 7
