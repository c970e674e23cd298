SELECT passengerid, coalesce(fare, on_ticket, overall) AS fare_filled,
       CASE WHEN fare IS NOT NULL THEN 'own' WHEN on_ticket IS NOT NULL THEN 'ticket'
            WHEN overall IS NOT NULL THEN 'overall' END AS filled_from
FROM (SELECT *, median(fare) OVER () AS overall FROM passengers)
LEFT JOIN (SELECT ticket, median(fare) AS on_ticket FROM passengers GROUP BY ticket) USING (ticket)
