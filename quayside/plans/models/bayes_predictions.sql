-- uses: bayes_models, usable_rows, scorable_rows
-- The test passengers scored by the models 'before' and 'after', and the unlabelled ones by 'all'.
SELECT *, 1 / (1 + exp(score_0 - score_1)) AS probability, (score_1 > score_0)::INTEGER AS prediction
FROM (
  SELECT * EXCLUDE (priors, weights), priors[1] + list_dot_product(x, weights[1]) AS score_0,
         priors[2] + list_dot_product(x, weights[2]) AS score_1
  FROM (
    SELECT unnest(['before', 'after']) AS stage, * FROM usable_rows WHERE side = 'test'
    UNION ALL BY NAME SELECT 'all' AS stage, * FROM scorable_rows WHERE list = 'unlabelled'
  )
  JOIN bayes_models USING (stage)
)
