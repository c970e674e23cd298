-- uses: bayes_predictions
SELECT passengerid, pclass, title, sex, age, fare, embarked, beingalone, probability, prediction,
       x AS features, score_0 AS raw_0, score_1 AS raw_1,
       1 - probability AS probability_0, probability AS probability_1
FROM bayes_predictions
WHERE stage = 'before'
