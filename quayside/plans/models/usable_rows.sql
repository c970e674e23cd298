-- uses: scorable_rows, train_test_split
SELECT s.* EXCLUDE (list, side), t.lot, t.side
FROM scorable_rows s JOIN (SELECT DISTINCT * FROM train_test_split) t USING (passengerid)
WHERE list = 'labelled' AND survived IN (0, 1)
