-- uses: coded_lists
SELECT feature, code, count(*) FILTER (list = 'labelled') AS labelled_rows,
       count(*) FILTER (list = 'unlabelled') AS unlabelled_rows,
       count(*) FILTER (list = 'labelled') / (SELECT nullif(count(*), 0) FROM passengers) AS labelled_share,
       count(*) FILTER (list = 'unlabelled') / (SELECT nullif(count(*), 0) FROM passengers_unlabelled)
         AS unlabelled_share
FROM (SELECT * FROM coded_lists WHERE list IN ('labelled', 'unlabelled'))
  UNPIVOT INCLUDE NULLS (code FOR feature IN (pclass, title, sex, age, fare, embarked, beingalone))
GROUP BY feature, code
