SELECT passengerid, (('0x' || md5('42:' || passengerid)[:8])::BIGINT % 100)::INTEGER AS lot,
       CASE WHEN lot < 80 THEN 'train' ELSE 'test' END AS side
FROM passengers
