-- uses: positional_load_labelled, positional_load_unlabelled
SELECT *, 'labelled' AS layout FROM positional_load_labelled
UNION ALL BY NAME
SELECT *, 'unlabelled' AS layout FROM positional_load_unlabelled
