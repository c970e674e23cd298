SELECT passengerid, regexp_extract(name, '[A-Za-z]+\.') AS title_token FROM passengers
