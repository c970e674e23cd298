SELECT column_name, count(value) AS filled_rows, count(*) - count(value) AS null_rows,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_number,
       max(value) AS max_number, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM (SELECT COLUMNS(* EXCLUDE (name, sex, ticket, cabin, embarked))::DOUBLE FROM passengers)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
UNION ALL
SELECT column_name, count(value), count(*) - count(value), NULL, NULL, NULL, NULL, min(value), max(value)
FROM passengers UNPIVOT INCLUDE NULLS (value FOR column_name IN (embarked, cabin))
GROUP BY column_name
