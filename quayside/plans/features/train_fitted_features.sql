-- uses: coded_lists
SELECT * EXCLUDE (list) FROM coded_lists WHERE list = 'split'
