SELECT cabin, count(*) AS passenger_count, count(DISTINCT ticket) AS ticket_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM passengers
WHERE cabin <> ''
GROUP BY cabin
HAVING count(*) >= 2
