-- uses: title_encode
SELECT title_token, title, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM passengers JOIN title_encode USING (passengerid)
GROUP BY ALL
