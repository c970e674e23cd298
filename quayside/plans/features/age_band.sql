SELECT passengerid, age, (1 + len([e FOR e IN [14, 28, 42, 56] IF age > e]))::INTEGER AS age_band
FROM passengers
