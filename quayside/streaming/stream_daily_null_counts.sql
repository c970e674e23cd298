SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_day, count(*) AS update_count,
       count(*) - count(age) AS null_age_rows, count(*) - count(embarked) AS null_embarked_rows,
       count(*) - count(cabin) AS null_cabin_rows
FROM (SELECT DISTINCT * FROM passenger_updates)
WHERE changed_at IS NOT NULL
GROUP BY change_day
