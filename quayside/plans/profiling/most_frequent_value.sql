SELECT embarked, count(*) AS passenger_count
FROM passengers
WHERE embarked IS NOT NULL
GROUP BY embarked
ORDER BY passenger_count DESC, embarked
LIMIT 1
