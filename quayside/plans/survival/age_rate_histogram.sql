-- uses: full_range_histograms
SELECT bucket, 5 * bucket AS value, passenger_count, coalesce(survival_rate, 0) AS survival_rate
FROM full_range_histograms
WHERE column_name = 'age' AND bucket BETWEEN 1 AND 20
