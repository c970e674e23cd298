-- uses: full_range_histograms
SELECT bucket, passenger_count
FROM full_range_histograms
WHERE column_name = 'fare' AND bucket BETWEEN 1 AND 20
