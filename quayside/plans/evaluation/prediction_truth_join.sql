-- uses: bayes_predictions, latest_outcomes
SELECT passengerid, prediction, o.survived, prediction = o.survived AS is_correct
FROM bayes_predictions JOIN latest_outcomes o USING (passengerid)
WHERE stage = 'all'
