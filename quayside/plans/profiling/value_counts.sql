-- How many passengers hold each non-null value of the id and of each text column.
SELECT column_name, value, count(*) AS copies
FROM (SELECT passengerid::VARCHAR AS passengerid, name, sex, ticket, cabin, embarked FROM passengers)
  UNPIVOT (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
