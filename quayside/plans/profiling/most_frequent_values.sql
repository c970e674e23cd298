-- uses: value_counts
SELECT column_name,
       row_number() OVER (PARTITION BY column_name ORDER BY copies DESC, value)::INTEGER AS frequency_rank,
       value, copies AS passenger_count
FROM value_counts
WHERE column_name IN ('embarked', 'cabin', 'ticket')
QUALIFY frequency_rank <= 5
