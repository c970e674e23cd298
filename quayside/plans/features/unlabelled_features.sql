-- uses: coded_lists
SELECT * EXCLUDE (list, side, survived) FROM coded_lists WHERE list = 'unlabelled'
