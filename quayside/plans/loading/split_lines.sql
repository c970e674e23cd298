-- Each uploaded line with its twelve fields, or with null if it is not well formed.
SELECT upload_id, line_no, line_text,
       CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){11}')
            THEN list_transform(
              regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
              lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
       END AS fields
FROM manifest_lines
