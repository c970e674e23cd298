-- uses: naive_bayes
WITH ranked AS (
  SELECT survived, rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2
           AS mean_rank
  FROM naive_bayes
), area AS (
  SELECT (sum(mean_rank * survived) - sum(survived) * (sum(survived) + 1) / 2)
           / nullif(sum(survived) * sum(1 - survived), 0) AS auc
  FROM ranked
)
SELECT pct::INTEGER AS threshold_pct,
       count(*) FILTER (probability > pct / 100 AND survived = 1) AS true_pos,
       count(*) FILTER (probability > pct / 100 AND survived = 0) AS false_pos,
       avg(((probability > pct / 100) = (survived = 1))::INTEGER) AS accuracy,
       (SELECT auc FROM area) AS auc
FROM range(101) AS thresholds(pct) LEFT JOIN naive_bayes ON true
GROUP BY pct
