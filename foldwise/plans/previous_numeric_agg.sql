-- Per applicant: count, mean, max, min and sum of every numeric prior-application column.
SELECT sk_id_curr,
       count(amt_annuity) AS previous_amt_annuity_count,
       avg(CAST(amt_annuity AS DOUBLE)) AS previous_amt_annuity_mean,
       CAST(max(amt_annuity) AS DOUBLE) AS previous_amt_annuity_max,
       CAST(min(amt_annuity) AS DOUBLE) AS previous_amt_annuity_min,
       coalesce(sum(CAST(amt_annuity AS DOUBLE)), 0.0) AS previous_amt_annuity_sum,
       count(amt_application) AS previous_amt_application_count,
       avg(CAST(amt_application AS DOUBLE)) AS previous_amt_application_mean,
       CAST(max(amt_application) AS DOUBLE) AS previous_amt_application_max,
       CAST(min(amt_application) AS DOUBLE) AS previous_amt_application_min,
       coalesce(sum(CAST(amt_application AS DOUBLE)), 0.0) AS previous_amt_application_sum,
       count(amt_credit) AS previous_amt_credit_count,
       avg(CAST(amt_credit AS DOUBLE)) AS previous_amt_credit_mean,
       CAST(max(amt_credit) AS DOUBLE) AS previous_amt_credit_max,
       CAST(min(amt_credit) AS DOUBLE) AS previous_amt_credit_min,
       coalesce(sum(CAST(amt_credit AS DOUBLE)), 0.0) AS previous_amt_credit_sum,
       count(amt_down_payment) AS previous_amt_down_payment_count,
       avg(CAST(amt_down_payment AS DOUBLE)) AS previous_amt_down_payment_mean,
       CAST(max(amt_down_payment) AS DOUBLE) AS previous_amt_down_payment_max,
       CAST(min(amt_down_payment) AS DOUBLE) AS previous_amt_down_payment_min,
       coalesce(sum(CAST(amt_down_payment AS DOUBLE)), 0.0) AS previous_amt_down_payment_sum,
       count(amt_goods_price) AS previous_amt_goods_price_count,
       avg(CAST(amt_goods_price AS DOUBLE)) AS previous_amt_goods_price_mean,
       CAST(max(amt_goods_price) AS DOUBLE) AS previous_amt_goods_price_max,
       CAST(min(amt_goods_price) AS DOUBLE) AS previous_amt_goods_price_min,
       coalesce(sum(CAST(amt_goods_price AS DOUBLE)), 0.0) AS previous_amt_goods_price_sum,
       count(days_decision) AS previous_days_decision_count,
       avg(CAST(days_decision AS DOUBLE)) AS previous_days_decision_mean,
       CAST(max(days_decision) AS DOUBLE) AS previous_days_decision_max,
       CAST(min(days_decision) AS DOUBLE) AS previous_days_decision_min,
       coalesce(sum(CAST(days_decision AS DOUBLE)), 0.0) AS previous_days_decision_sum,
       count(cnt_payment) AS previous_cnt_payment_count,
       avg(CAST(cnt_payment AS DOUBLE)) AS previous_cnt_payment_mean,
       CAST(max(cnt_payment) AS DOUBLE) AS previous_cnt_payment_max,
       CAST(min(cnt_payment) AS DOUBLE) AS previous_cnt_payment_min,
       coalesce(sum(CAST(cnt_payment AS DOUBLE)), 0.0) AS previous_cnt_payment_sum,
       count(days_first_due) AS previous_days_first_due_count,
       avg(CAST(days_first_due AS DOUBLE)) AS previous_days_first_due_mean,
       CAST(max(days_first_due) AS DOUBLE) AS previous_days_first_due_max,
       CAST(min(days_first_due) AS DOUBLE) AS previous_days_first_due_min,
       coalesce(sum(CAST(days_first_due AS DOUBLE)), 0.0) AS previous_days_first_due_sum,
       count(days_termination) AS previous_days_termination_count,
       avg(CAST(days_termination AS DOUBLE)) AS previous_days_termination_mean,
       CAST(max(days_termination) AS DOUBLE) AS previous_days_termination_max,
       CAST(min(days_termination) AS DOUBLE) AS previous_days_termination_min,
       coalesce(sum(CAST(days_termination AS DOUBLE)), 0.0) AS previous_days_termination_sum,
       count(nflag_insured_on_approval) AS previous_nflag_insured_on_approval_count,
       avg(CAST(nflag_insured_on_approval AS DOUBLE)) AS previous_nflag_insured_on_approval_mean,
       CAST(max(nflag_insured_on_approval) AS DOUBLE) AS previous_nflag_insured_on_approval_max,
       CAST(min(nflag_insured_on_approval) AS DOUBLE) AS previous_nflag_insured_on_approval_min,
       coalesce(sum(CAST(nflag_insured_on_approval AS DOUBLE)), 0.0) AS previous_nflag_insured_on_approval_sum
FROM previous_application
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
