-- uses: split_lines
-- The fields of each line read as every type of number, with null where they do not fit.
SELECT *, list_transform(longs, lambda n: try_cast(n AS INTEGER)) AS ints
FROM (
  SELECT *,
         list_transform(fields, lambda f: CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *')
                                               THEN try_cast(trim(f) AS BIGINT) END) AS longs,
         list_transform(fields, lambda f: CASE
           WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim(f) AS DOUBLE)) THEN try_cast(trim(f) AS DOUBLE) END) AS doubles
  FROM split_lines
)
