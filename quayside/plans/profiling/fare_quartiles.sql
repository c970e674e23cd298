SELECT count(fare) AS known_fares, quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS q2,
       quantile_cont(fare, 0.75) AS q3
FROM passengers
