-- uses: stream_scoring
SELECT make_timestamp(epoch_us(reported_at))::DATE AS report_day, count(*) AS report_count,
       count(prediction) AS matched_reports, count(*) FILTER (prediction = survived) AS correct,
       avg((prediction = survived)::INTEGER) AS accuracy
FROM (SELECT DISTINCT * FROM outcome_reports)
LEFT JOIN stream_scoring USING (passengerid)
WHERE survived IN (0, 1) AND reported_at IS NOT NULL
GROUP BY report_day
