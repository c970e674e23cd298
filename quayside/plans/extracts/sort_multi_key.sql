SELECT passengerid, embarked, sex, name,
       row_number() OVER (
         ORDER BY embarked DESC NULLS LAST, sex NULLS FIRST, name NULLS FIRST, passengerid
       ) AS sort_position
FROM passengers
