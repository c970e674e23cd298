SELECT CASE WHEN regexp_full_match(_c0, integer_text) THEN try_cast(trim(_c0) AS BIGINT) END AS passengerid,
       CASE WHEN regexp_full_match(_c1, integer_text) THEN try_cast(trim(_c1) AS INTEGER) END AS pclass,
       _c2 AS name,
       _c3 AS sex,
       CASE WHEN regexp_full_match(_c4, decimal_text) AND isfinite(try_cast(trim(_c4) AS DOUBLE))
            THEN try_cast(trim(_c4) AS DOUBLE) END AS age,
       CASE WHEN regexp_full_match(_c5, integer_text) THEN try_cast(trim(_c5) AS INTEGER) END AS sibsp,
       CASE WHEN regexp_full_match(_c6, integer_text) THEN try_cast(trim(_c6) AS INTEGER) END AS parch,
       _c7 AS ticket,
       CASE WHEN regexp_full_match(_c8, decimal_text) AND isfinite(try_cast(trim(_c8) AS DOUBLE))
            THEN try_cast(trim(_c8) AS DOUBLE) END AS fare,
       _c9 AS cabin,
       _c10 AS embarked
FROM (
  SELECT *, ' *[+-]?[0-9]+ *' AS integer_text,
         ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS decimal_text
  FROM positional_unlabelled
)
