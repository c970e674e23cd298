-- uses: loaded_lines
SELECT * FROM loaded_lines
