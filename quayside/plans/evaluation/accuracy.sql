-- uses: naive_bayes
SELECT count(*) AS test_rows, count(*) FILTER (prediction = survived) AS correct,
       avg((prediction = survived)::INTEGER) AS accuracy
FROM naive_bayes
