SELECT passengerid, survived, sex, embarked AS port, try_cast(trunc(age) AS INTEGER) AS age_years,
       sibsp::BIGINT + parch AS relatives
FROM passengers
WHERE pclass = 3 AND sibsp::BIGINT + parch > 0 AND age IS NOT NULL AND cabin IS NULL
