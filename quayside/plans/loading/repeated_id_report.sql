-- uses: loaded_lines
SELECT passengerid, count(*) AS copies, count(DISTINCT upload_id) AS uploads,
       count(DISTINCT (survived, pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked))
         AS versions,
       count(DISTINCT survived) > 1 AS label_conflict
FROM loaded_lines
GROUP BY passengerid
HAVING count(*) > 1
