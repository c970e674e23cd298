-- uses: alone_flag
SELECT sibsp::BIGINT + parch AS relatives, beingalone, count(*) AS passenger_count,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate
FROM passengers JOIN alone_flag USING (passengerid)
GROUP BY ALL
