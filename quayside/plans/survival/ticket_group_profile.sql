SELECT ticket, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate,
       median(age) AS median_age,
       first(embarked ORDER BY from_port DESC, embarked) FILTER (embarked IS NOT NULL) AS usual_port
FROM (SELECT *, count(*) OVER (PARTITION BY ticket, embarked) AS from_port FROM passengers)
WHERE ticket IS NOT NULL
GROUP BY ticket
