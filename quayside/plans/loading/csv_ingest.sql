-- uses: loaded_lines
SELECT * EXCLUDE (upload_id, line_no) FROM loaded_lines
