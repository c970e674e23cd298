SELECT passengerid, CASE sign(sibsp::BIGINT + parch) WHEN 0 THEN 1 WHEN 1 THEN 0 END AS beingalone
FROM passengers
