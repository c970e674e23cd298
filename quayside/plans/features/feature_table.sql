-- uses: title_encode, sex_encode, age_impute_group_median, fare_quartile_level, port_impute_mode, alone_flag
SELECT passengerid, survived, pclass, title, sex_code AS sex, age_band AS age, fare_level AS fare,
       port_code AS embarked, beingalone
FROM passengers
JOIN title_encode USING (passengerid)
JOIN sex_encode USING (passengerid)
JOIN age_impute_group_median USING (passengerid)
JOIN fare_quartile_level USING (passengerid)
JOIN port_impute_mode USING (passengerid)
JOIN alone_flag USING (passengerid)
