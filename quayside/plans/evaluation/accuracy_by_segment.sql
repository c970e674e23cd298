-- uses: bayes_predictions
SELECT pclass, sex, age, count(*) AS test_rows, sum(survived)::BIGINT AS survivors,
       sum(prediction)::BIGINT AS predicted_survivors, count(*) FILTER (prediction = survived) AS correct,
       avg((prediction = survived)::INTEGER) AS accuracy
FROM bayes_predictions
WHERE stage = 'before'
GROUP BY pclass, sex, age
