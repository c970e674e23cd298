SELECT CASE WHEN regexp_full_match(_c0, integer_text) THEN try_cast(trim(_c0) AS BIGINT) END AS passengerid,
       CASE WHEN regexp_full_match(_c1, integer_text) THEN try_cast(trim(_c1) AS INTEGER) END AS survived,
       CASE WHEN regexp_full_match(_c2, integer_text) THEN try_cast(trim(_c2) AS INTEGER) END AS pclass,
       _c3 AS name,
       _c4 AS sex,
       CASE WHEN regexp_full_match(_c5, decimal_text) AND isfinite(try_cast(trim(_c5) AS DOUBLE))
            THEN try_cast(trim(_c5) AS DOUBLE) END AS age,
       CASE WHEN regexp_full_match(_c6, integer_text) THEN try_cast(trim(_c6) AS INTEGER) END AS sibsp,
       CASE WHEN regexp_full_match(_c7, integer_text) THEN try_cast(trim(_c7) AS INTEGER) END AS parch,
       _c8 AS ticket,
       CASE WHEN regexp_full_match(_c9, decimal_text) AND isfinite(try_cast(trim(_c9) AS DOUBLE))
            THEN try_cast(trim(_c9) AS DOUBLE) END AS fare,
       _c10 AS cabin,
       _c11 AS embarked
FROM (
  SELECT *, ' *[+-]?[0-9]+ *' AS integer_text,
         ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS decimal_text
  FROM positional_labelled
)
