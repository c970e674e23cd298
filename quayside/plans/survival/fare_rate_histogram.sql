-- uses: full_range_histograms
SELECT bucket, 10 * bucket AS value, passenger_count, coalesce(survival_rate, 0) AS survival_rate
FROM full_range_histograms
WHERE column_name = 'fare' AND bucket BETWEEN 1 AND 15 AND passenger_count > 0
