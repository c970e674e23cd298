-- uses: group_median
SELECT passengerid, coalesce(age, trunc(median_age)) AS age_filled,
       age IS NULL AND median_age IS NOT NULL AS imputed,
       (1 + len([e FOR e IN [14, 28, 42, 56] IF coalesce(age, trunc(median_age)) > e]))::INTEGER AS age_band
FROM passengers LEFT JOIN group_median USING (pclass, sex)
