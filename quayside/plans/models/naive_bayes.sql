-- uses: bayes_predictions
SELECT passengerid, survived, probability, prediction FROM bayes_predictions WHERE stage = 'before'
