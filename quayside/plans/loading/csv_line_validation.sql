-- uses: numbered_lines
SELECT upload_id, line_no, fault, CASE WHEN fault = 'bad_number' THEN unfit END AS column_name, line_text
FROM (
  SELECT *,
         CASE WHEN fields[2] IS NOT NULL AND ints[2] IS NULL THEN 'survived'
              WHEN fields[3] IS NOT NULL AND ints[3] IS NULL THEN 'pclass'
              WHEN fields[6] IS NOT NULL AND doubles[6] IS NULL THEN 'age'
              WHEN fields[7] IS NOT NULL AND ints[7] IS NULL THEN 'sibsp'
              WHEN fields[8] IS NOT NULL AND ints[8] IS NULL THEN 'parch'
              WHEN fields[10] IS NOT NULL AND doubles[10] IS NULL THEN 'fare' END AS unfit,
         CASE WHEN regexp_full_match(line_text, ' *') THEN 'blank'
              WHEN fields IS NULL THEN 'malformed'
              WHEN longs[1] IS NULL THEN 'bad_id'
              WHEN unfit IS NOT NULL THEN 'bad_number' END AS fault
  FROM numbered_lines
  WHERE line_no <> 1
)
WHERE fault IS NOT NULL
