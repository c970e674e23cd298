-- uses: accuracy, naive_bayes, usable_rows
SELECT *, (SELECT avg((survived = majority_label)::INTEGER) FROM naive_bayes) AS baseline_accuracy
FROM (
  SELECT *, (SELECT coalesce(avg(survived) > 0.5, false)::INTEGER FROM usable_rows WHERE side = 'train')
           AS majority_label
  FROM accuracy
)
