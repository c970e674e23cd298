-- uses: train_test_split, positional_load_unlabelled, csv_ingest
-- The features of every list. The statistics come from the rows marked as fitted: all labelled
-- passengers, or for the list 'split' only their training side.
WITH lists AS (
  SELECT 'labelled' AS list, 'all' AS basis, true AS fitted, * FROM passengers
  UNION ALL BY NAME SELECT 'unlabelled' AS list, 'all' AS basis, * FROM passengers_unlabelled
  UNION ALL BY NAME SELECT 'positional' AS list, 'all' AS basis, * FROM positional_load_unlabelled
  UNION ALL BY NAME SELECT 'uploaded' AS list, 'all' AS basis, * FROM csv_ingest
  UNION ALL BY NAME SELECT 'split' AS list, 'train' AS basis, side = 'train' AS fitted, *
                    FROM passengers JOIN train_test_split USING (passengerid)
), ages AS (
  SELECT basis, pclass, sex, trunc(median(age)) AS fill_age
  FROM lists
  WHERE fitted AND pclass IN (1, 2, 3) AND sex IN ('male', 'female')
  GROUP BY ALL
), fares AS (
  SELECT basis, quantile_cont(fare, [0.25, 0.5, 0.75]) AS q FROM lists WHERE fitted GROUP BY basis
), ports AS (
  SELECT basis, embarked AS fill_port
  FROM lists
  WHERE fitted AND embarked IS NOT NULL
  GROUP BY basis, embarked
  QUALIFY row_number() OVER (PARTITION BY basis ORDER BY count(*) DESC, embarked) = 1
), filled AS (
  SELECT *, regexp_extract(name, '[A-Za-z]+\.') AS title_token, coalesce(age, fill_age) AS years,
         coalesce(fare, q[2]) AS paid, coalesce(embarked, fill_port) AS port
  FROM lists LEFT JOIN ages USING (basis, pclass, sex)
  LEFT JOIN fares USING (basis) LEFT JOIN ports USING (basis)
)
SELECT list, side, passengerid, survived, pclass,
       CASE WHEN title_token = 'Mr.' THEN 1
            WHEN title_token IN ('Miss.', 'Mlle.', 'Ms.') THEN 2
            WHEN title_token IN ('Mrs.', 'Mme.') THEN 3
            WHEN title_token = 'Master.' THEN 4
            WHEN title_token IN ('Capt.', 'Col.', 'Countess.', 'Don.', 'Dona.', 'Dr.', 'Jonkheer.',
                                 'Lady.', 'Major.', 'Rev.', 'Sir.') THEN 5 END AS title,
       CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex,
       (1 + len([e FOR e IN [14, 28, 42, 56] IF years > e]))::INTEGER AS age,
       1 + (paid > q[1])::INT + (paid > q[2])::INT + (paid > q[3])::INT AS fare,
       list_position(['Q', 'C', 'S'], port) AS embarked,
       CASE sign(sibsp::BIGINT + parch) WHEN 0 THEN 1 WHEN 1 THEN 0 END AS beingalone
FROM filled
