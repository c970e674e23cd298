SELECT passengerid, pclass AS travel_class, embarked AS port,
       try_cast(trunc(age) AS INTEGER) AS age_years, try_cast(trunc(fare) AS INTEGER) AS whole_fare
FROM passengers
