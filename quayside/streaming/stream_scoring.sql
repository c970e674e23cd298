-- uses: bayes_predictions
SELECT passengerid, prediction IS NOT NULL AS scored, probability, prediction
FROM passengers_unlabelled
LEFT JOIN (SELECT * FROM bayes_predictions WHERE stage = 'all') USING (passengerid)
