-- Gender codes F and M mapped to 0 and 1 (kept as text or blanked when unmapped), and the
-- accompaniment type with a default, for every applicant of both tables.
WITH both_tables AS (
    SELECT sk_id_curr, code_gender, name_type_suite FROM application_train
    UNION ALL
    SELECT sk_id_curr, code_gender, name_type_suite FROM application_test
)
SELECT sk_id_curr,
       CASE code_gender WHEN 'F' THEN '0' WHEN 'M' THEN '1' ELSE code_gender END AS gender_kept,
       CASE code_gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 END AS gender_blanked,
       coalesce(name_type_suite, 'Unaccompanied') AS suite_filled
FROM both_tables
