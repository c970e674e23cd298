-- uses: usable_rows, scorable_rows, latest_outcomes
-- Naive Bayes fitted on the training side ('before'), on that and the reported outcomes ('after'),
-- and on all usable passengers ('all'). Index 1 of each list is for the label 0, index 2 for 1.
WITH training AS (
  SELECT unnest(['before', 'after']) AS stage, survived, x FROM usable_rows WHERE side = 'train'
  UNION ALL SELECT 'all', survived, x FROM usable_rows
  UNION ALL SELECT 'after', o.survived, x
            FROM scorable_rows JOIN latest_outcomes o USING (passengerid) WHERE list = 'unlabelled'
), counts AS (
  SELECT stage, survived, count(*) AS n, sum(list_sum(x)) AS total,
         [sum(x[1]), sum(x[2]), sum(x[3]), sum(x[4]), sum(x[5]), sum(x[6]), sum(x[7])] AS sums
  FROM training
  GROUP BY stage, survived
), parameters AS (
  SELECT *, ln((n + 1) / (sum(n) OVER (PARTITION BY stage) + 2)) AS prior,
         [ln((s + 1) / (total + 7)) FOR s IN sums] AS weight
  FROM counts
)
SELECT stage, sum(n)::BIGINT AS train_rows, list(prior ORDER BY survived) AS priors,
       list(weight ORDER BY survived) AS weights
FROM parameters
GROUP BY stage
