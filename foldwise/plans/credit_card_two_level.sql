-- Monthly credit card balances rolled up per prior application, then per applicant of previous_application,
-- one row per applicant and balance column.
WITH long AS (
    SELECT sk_id_prev, 'months_balance' AS c, CAST(months_balance AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'amt_balance' AS c, CAST(amt_balance AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'amt_credit_limit_actual' AS c, CAST(amt_credit_limit_actual AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'amt_drawings_atm_current' AS c, CAST(amt_drawings_atm_current AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'amt_drawings_current' AS c, CAST(amt_drawings_current AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'amt_inst_min_regularity' AS c, CAST(amt_inst_min_regularity AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'amt_payment_current' AS c, CAST(amt_payment_current AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'amt_total_receivable' AS c, CAST(amt_total_receivable AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'cnt_drawings_current' AS c, CAST(cnt_drawings_current AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'cnt_drawings_atm_current' AS c, CAST(cnt_drawings_atm_current AS DOUBLE) AS v FROM credit_card_balance
    UNION ALL
    SELECT sk_id_prev, 'sk_dpd' AS c, CAST(sk_dpd AS DOUBLE) AS v FROM credit_card_balance
), loan AS (
    SELECT sk_id_prev, c,
           CAST(count(v) AS DOUBLE) AS s_count, avg(v) AS s_mean, max(v) AS s_max, min(v) AS s_min,
           coalesce(sum(v), 0.0) AS s_sum
    FROM long
    GROUP BY sk_id_prev, c
), columns AS (
    SELECT DISTINCT c FROM long
), pairs AS (
    SELECT p.sk_id_curr, p.sk_id_prev, columns.c
    FROM previous_application p, columns
    WHERE p.sk_id_curr IS NOT NULL
), bridged AS (
    SELECT pairs.sk_id_curr, pairs.c, loan.s_count, loan.s_mean, loan.s_max, loan.s_min, loan.s_sum
    FROM pairs LEFT JOIN loan ON pairs.sk_id_prev = loan.sk_id_prev AND pairs.c = loan.c
)
SELECT sk_id_curr, 'credit_card_' || c AS feature,
       count(s_count) AS count_count, avg(s_count) AS count_mean, max(s_count) AS count_max,
       min(s_count) AS count_min, coalesce(sum(s_count), 0.0) AS count_sum,
       count(s_mean) AS mean_count, avg(s_mean) AS mean_mean, max(s_mean) AS mean_max,
       min(s_mean) AS mean_min, coalesce(sum(s_mean), 0.0) AS mean_sum,
       count(s_max) AS max_count, avg(s_max) AS max_mean, max(s_max) AS max_max,
       min(s_max) AS max_min, coalesce(sum(s_max), 0.0) AS max_sum,
       count(s_min) AS min_count, avg(s_min) AS min_mean, max(s_min) AS min_max,
       min(s_min) AS min_min, coalesce(sum(s_min), 0.0) AS min_sum,
       count(s_sum) AS sum_count, avg(s_sum) AS sum_mean, max(s_sum) AS sum_max,
       min(s_sum) AS sum_min, coalesce(sum(s_sum), 0.0) AS sum_sum
FROM bridged
GROUP BY sk_id_curr, c
