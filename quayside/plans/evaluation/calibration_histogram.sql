-- uses: naive_bayes
SELECT bucket, count(passengerid) AS test_rows, avg(probability) AS mean_probability,
       avg(survived) AS observed_rate
FROM range(1, 21) AS buckets(bucket)
LEFT JOIN naive_bayes ON probability >= (bucket - 1) / 20 AND (probability < bucket / 20 OR bucket = 20)
GROUP BY bucket
