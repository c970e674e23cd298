-- uses: fare_quartile_level, rate_by_class
SELECT p.pclass, fare_level, count(*) AS passenger_count, min(fare) AS min_fare, max(fare) AS max_fare,
       round(100 * sum(survived) / nullif(count(survived), 0)) / 100 AS survival_rate,
       any_value(c.survival_rate) AS class_rate
FROM passengers p
JOIN fare_quartile_level USING (passengerid)
JOIN rate_by_class c ON c.pclass IS NOT DISTINCT FROM p.pclass
GROUP BY p.pclass, fare_level
