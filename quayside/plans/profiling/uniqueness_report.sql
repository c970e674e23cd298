-- uses: value_counts
SELECT column_name, coalesce(sum(copies), 0)::BIGINT AS filled_rows, count(copies) AS distinct_values,
       count(*) FILTER (copies > 1) AS repeated_values,
       coalesce(sum(copies) FILTER (copies > 1), 0)::BIGINT AS rows_in_repeats,
       coalesce(max(copies), 0) AS largest_group
FROM (SELECT unnest(['passengerid', 'name', 'sex', 'ticket', 'cabin', 'embarked']) AS column_name)
LEFT JOIN value_counts USING (column_name)
GROUP BY column_name
