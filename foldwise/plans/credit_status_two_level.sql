WITH months AS (
    SELECT 'bureau_balance' AS source_table, sk_id_bureau AS loan, status AS value FROM bureau_balance
    UNION ALL SELECT 'pos_cash_balance', sk_id_prev, name_contract_status FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', sk_id_prev, name_contract_status FROM credit_card_balance
), owners AS (
    SELECT DISTINCT 'bureau_balance' AS source_table, sk_id_bureau AS loan, sk_id_curr FROM bureau
    UNION ALL SELECT DISTINCT unnest(['pos_cash_balance', 'credit_card_balance']), sk_id_prev, sk_id_curr FROM previous_application
), loans AS (
    SELECT source_table, sk_id_curr, loan, count(*) AS rows FROM months JOIN owners USING (source_table, loan) GROUP BY ALL
), applicant_values AS (
    SELECT DISTINCT source_table, sk_id_curr, value FROM months JOIN loans USING (source_table, loan) WHERE value IS NOT NULL
), cells AS (
    SELECT source_table, sk_id_curr, v.value, l.loan, l.rows,
           (SELECT count(*) FROM months m WHERE m.source_table = l.source_table AND m.loan = l.loan AND m.value = v.value) AS months
    FROM applicant_values v JOIN loans l USING (source_table, sk_id_curr)
)
SELECT source_table, sk_id_curr, value, count(*) AS loans,
       sum(months)::BIGINT AS months_sum, avg(months) AS months_mean, max(months) AS months_max, min(months) AS months_min,
       sum(months / rows) AS share_sum, avg(months / rows) AS share_mean, max(months / rows) AS share_max, min(months / rows) AS share_min
FROM cells GROUP BY ALL
