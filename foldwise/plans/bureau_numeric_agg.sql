-- Per applicant: count, mean, max, min and sum of every numeric bureau column.
SELECT sk_id_curr,
       count(days_credit) AS bureau_days_credit_count,
       avg(CAST(days_credit AS DOUBLE)) AS bureau_days_credit_mean,
       CAST(max(days_credit) AS DOUBLE) AS bureau_days_credit_max,
       CAST(min(days_credit) AS DOUBLE) AS bureau_days_credit_min,
       coalesce(sum(CAST(days_credit AS DOUBLE)), 0.0) AS bureau_days_credit_sum,
       count(credit_day_overdue) AS bureau_credit_day_overdue_count,
       avg(CAST(credit_day_overdue AS DOUBLE)) AS bureau_credit_day_overdue_mean,
       CAST(max(credit_day_overdue) AS DOUBLE) AS bureau_credit_day_overdue_max,
       CAST(min(credit_day_overdue) AS DOUBLE) AS bureau_credit_day_overdue_min,
       coalesce(sum(CAST(credit_day_overdue AS DOUBLE)), 0.0) AS bureau_credit_day_overdue_sum,
       count(days_credit_enddate) AS bureau_days_credit_enddate_count,
       avg(CAST(days_credit_enddate AS DOUBLE)) AS bureau_days_credit_enddate_mean,
       CAST(max(days_credit_enddate) AS DOUBLE) AS bureau_days_credit_enddate_max,
       CAST(min(days_credit_enddate) AS DOUBLE) AS bureau_days_credit_enddate_min,
       coalesce(sum(CAST(days_credit_enddate AS DOUBLE)), 0.0) AS bureau_days_credit_enddate_sum,
       count(days_enddate_fact) AS bureau_days_enddate_fact_count,
       avg(CAST(days_enddate_fact AS DOUBLE)) AS bureau_days_enddate_fact_mean,
       CAST(max(days_enddate_fact) AS DOUBLE) AS bureau_days_enddate_fact_max,
       CAST(min(days_enddate_fact) AS DOUBLE) AS bureau_days_enddate_fact_min,
       coalesce(sum(CAST(days_enddate_fact AS DOUBLE)), 0.0) AS bureau_days_enddate_fact_sum,
       count(amt_credit_max_overdue) AS bureau_amt_credit_max_overdue_count,
       avg(CAST(amt_credit_max_overdue AS DOUBLE)) AS bureau_amt_credit_max_overdue_mean,
       CAST(max(amt_credit_max_overdue) AS DOUBLE) AS bureau_amt_credit_max_overdue_max,
       CAST(min(amt_credit_max_overdue) AS DOUBLE) AS bureau_amt_credit_max_overdue_min,
       coalesce(sum(CAST(amt_credit_max_overdue AS DOUBLE)), 0.0) AS bureau_amt_credit_max_overdue_sum,
       count(cnt_credit_prolong) AS bureau_cnt_credit_prolong_count,
       avg(CAST(cnt_credit_prolong AS DOUBLE)) AS bureau_cnt_credit_prolong_mean,
       CAST(max(cnt_credit_prolong) AS DOUBLE) AS bureau_cnt_credit_prolong_max,
       CAST(min(cnt_credit_prolong) AS DOUBLE) AS bureau_cnt_credit_prolong_min,
       coalesce(sum(CAST(cnt_credit_prolong AS DOUBLE)), 0.0) AS bureau_cnt_credit_prolong_sum,
       count(amt_credit_sum) AS bureau_amt_credit_sum_count,
       avg(CAST(amt_credit_sum AS DOUBLE)) AS bureau_amt_credit_sum_mean,
       CAST(max(amt_credit_sum) AS DOUBLE) AS bureau_amt_credit_sum_max,
       CAST(min(amt_credit_sum) AS DOUBLE) AS bureau_amt_credit_sum_min,
       coalesce(sum(CAST(amt_credit_sum AS DOUBLE)), 0.0) AS bureau_amt_credit_sum_sum,
       count(amt_credit_sum_debt) AS bureau_amt_credit_sum_debt_count,
       avg(CAST(amt_credit_sum_debt AS DOUBLE)) AS bureau_amt_credit_sum_debt_mean,
       CAST(max(amt_credit_sum_debt) AS DOUBLE) AS bureau_amt_credit_sum_debt_max,
       CAST(min(amt_credit_sum_debt) AS DOUBLE) AS bureau_amt_credit_sum_debt_min,
       coalesce(sum(CAST(amt_credit_sum_debt AS DOUBLE)), 0.0) AS bureau_amt_credit_sum_debt_sum,
       count(amt_credit_sum_overdue) AS bureau_amt_credit_sum_overdue_count,
       avg(CAST(amt_credit_sum_overdue AS DOUBLE)) AS bureau_amt_credit_sum_overdue_mean,
       CAST(max(amt_credit_sum_overdue) AS DOUBLE) AS bureau_amt_credit_sum_overdue_max,
       CAST(min(amt_credit_sum_overdue) AS DOUBLE) AS bureau_amt_credit_sum_overdue_min,
       coalesce(sum(CAST(amt_credit_sum_overdue AS DOUBLE)), 0.0) AS bureau_amt_credit_sum_overdue_sum,
       count(days_credit_update) AS bureau_days_credit_update_count,
       avg(CAST(days_credit_update AS DOUBLE)) AS bureau_days_credit_update_mean,
       CAST(max(days_credit_update) AS DOUBLE) AS bureau_days_credit_update_max,
       CAST(min(days_credit_update) AS DOUBLE) AS bureau_days_credit_update_min,
       coalesce(sum(CAST(days_credit_update AS DOUBLE)), 0.0) AS bureau_days_credit_update_sum,
       count(amt_annuity) AS bureau_amt_annuity_count,
       avg(CAST(amt_annuity AS DOUBLE)) AS bureau_amt_annuity_mean,
       CAST(max(amt_annuity) AS DOUBLE) AS bureau_amt_annuity_max,
       CAST(min(amt_annuity) AS DOUBLE) AS bureau_amt_annuity_min,
       coalesce(sum(CAST(amt_annuity AS DOUBLE)), 0.0) AS bureau_amt_annuity_sum
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
