SELECT pclass, sex, count(age) AS known_ages, median(age) AS median_age,
       try_cast(trunc(median(age)) AS BIGINT) AS fill_age
FROM passengers
WHERE pclass IN (1, 2, 3) AND sex IN ('male', 'female')
GROUP BY pclass, sex
