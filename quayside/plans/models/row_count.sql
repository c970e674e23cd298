-- uses: train_test_split, usable_rows
SELECT count(*) AS test_rows, (SELECT count(*) FROM usable_rows WHERE side = 'test') AS usable_rows
FROM train_test_split
WHERE side = 'test'
