-- uses: numbered_lines
SELECT upload_id, line_no, longs[1] AS passengerid, ints[2] AS survived, ints[3] AS pclass,
       fields[4] AS name, fields[5] AS sex, doubles[6] AS age, ints[7] AS sibsp, ints[8] AS parch,
       fields[9] AS ticket, doubles[10] AS fare, fields[11] AS cabin, fields[12] AS embarked
FROM numbered_lines
WHERE longs[1] IS NOT NULL
