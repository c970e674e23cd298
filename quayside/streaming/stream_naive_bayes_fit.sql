-- uses: scorable_rows
WITH terms AS (
  SELECT survived, unnest(range(1, 8)) AS j,
         unnest(['pclass', 'title', 'sex', 'age', 'fare', 'embarked', 'beingalone']) AS feature
  FROM (VALUES (0), (1)) AS labels(survived)
), counts AS (
  SELECT survived, feature, count(x) AS label_rows, coalesce(sum(x[j]), 0)::BIGINT AS feature_sum
  FROM terms
  LEFT JOIN (SELECT * FROM scorable_rows WHERE list IN ('labelled', 'uploaded')) USING (survived)
  GROUP BY survived, feature
)
SELECT *, ln((label_rows + 1) / (sum(label_rows) OVER (PARTITION BY feature) + 2)) AS log_prior,
       ln((feature_sum + 1) / (sum(feature_sum) OVER (PARTITION BY survived) + 7)) AS log_weight
FROM counts
