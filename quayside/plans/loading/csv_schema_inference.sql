-- uses: numbered_lines
SELECT upload_id, n::INTEGER AS column_no,
       max(fields[n]) FILTER (line_no = 1) AS column_name,
       count(fields[n]) FILTER (line_no <> 1) AS filled_fields,
       CASE filled_fields WHEN 0 THEN 'string'
            WHEN count(ints[n]) FILTER (line_no <> 1) THEN 'int'
            WHEN count(longs[n]) FILTER (line_no <> 1) THEN 'bigint'
            WHEN count(doubles[n]) FILTER (line_no <> 1) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM (SELECT *, unnest(range(1, 13)) AS n FROM numbered_lines)
GROUP BY upload_id, n
