-- uses: rate_by_class, rate_by_sex, rate_by_port_sex, rate_alone_vs_accompanied, age_rate_histogram, fare_rate_histogram
SELECT 'class' AS report, pclass::VARCHAR AS segment, NULL::VARCHAR AS subsegment,
       passenger_count, survival_rate
FROM rate_by_class
UNION ALL SELECT 'sex', sex, NULL, passenger_count, survival_rate FROM rate_by_sex
UNION ALL SELECT 'port_sex', embarked, sex, passenger_count, survival_rate FROM rate_by_port_sex
UNION ALL SELECT 'company', cohort, NULL, passenger_count, survival_rate FROM rate_alone_vs_accompanied
UNION ALL SELECT 'age', bucket::VARCHAR, NULL, passenger_count, survival_rate FROM age_rate_histogram
UNION ALL SELECT 'fare', bucket::VARCHAR, NULL, passenger_count, survival_rate FROM fare_rate_histogram
