SELECT passengerid, embarked, list_position(['Q', 'C', 'S'], embarked) AS port_code FROM passengers
