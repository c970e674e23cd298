SELECT passengerid, sex, CASE sex WHEN 'male' THEN 0 WHEN 'female' THEN 1 END AS sex_code FROM passengers
