SELECT count(*) AS row_count, count(*) - count(age) AS null_age_rows,
       count(*) - count(embarked) AS null_embarked_rows, count(*) - count(cabin) AS null_cabin_rows
FROM passengers
