SELECT passengerid, coalesce(fare, median(fare) OVER ()) AS fare_filled,
       fare IS NULL AND count(fare) OVER () > 0 AS imputed
FROM passengers
