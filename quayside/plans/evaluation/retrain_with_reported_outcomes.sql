-- uses: bayes_predictions
SELECT stage, train_rows, count(*) AS test_rows, count(*) FILTER (prediction = survived) AS correct,
       avg((prediction = survived)::INTEGER) AS accuracy,
       avg(-ln(CASE WHEN survived = 1 THEN probability ELSE 1 - probability END)) AS log_loss
FROM bayes_predictions
WHERE stage <> 'all'
GROUP BY stage, train_rows
