-- Per applicant, string column and value of bureau: occurrences and share of the applicant's rows.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS group_size
    FROM bureau
    WHERE sk_id_curr IS NOT NULL
), long AS (
    SELECT sk_id_curr, group_size, 'credit_active' AS column_name, credit_active AS value FROM sized
    UNION ALL
    SELECT sk_id_curr, group_size, 'credit_currency', credit_currency FROM sized
    UNION ALL
    SELECT sk_id_curr, group_size, 'credit_type', credit_type FROM sized
)
SELECT sk_id_curr, column_name, value,
       count(*) AS value_count,
       any_value(group_size) AS group_size,
       count(*) / any_value(group_size) AS value_share
FROM long
WHERE value IS NOT NULL
GROUP BY sk_id_curr, column_name, value
