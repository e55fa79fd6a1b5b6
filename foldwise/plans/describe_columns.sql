-- Count, mean, sample standard deviation, min, exact quartiles and max of every numeric training column.
SELECT 'target' AS column_name, count(target) AS count, avg(CAST(target AS DOUBLE)) AS mean,
       stddev_samp(CAST(target AS DOUBLE)) AS std, CAST(min(target) AS DOUBLE) AS min,
       quantile_cont(CAST(target AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(target AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(target AS DOUBLE), 0.75) AS p75, CAST(max(target) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'cnt_children' AS column_name, count(cnt_children) AS count, avg(CAST(cnt_children AS DOUBLE)) AS mean,
       stddev_samp(CAST(cnt_children AS DOUBLE)) AS std, CAST(min(cnt_children) AS DOUBLE) AS min,
       quantile_cont(CAST(cnt_children AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(cnt_children AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(cnt_children AS DOUBLE), 0.75) AS p75, CAST(max(cnt_children) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'amt_income_total' AS column_name, count(amt_income_total) AS count, avg(CAST(amt_income_total AS DOUBLE)) AS mean,
       stddev_samp(CAST(amt_income_total AS DOUBLE)) AS std, CAST(min(amt_income_total) AS DOUBLE) AS min,
       quantile_cont(CAST(amt_income_total AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(amt_income_total AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amt_income_total AS DOUBLE), 0.75) AS p75, CAST(max(amt_income_total) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'amt_credit' AS column_name, count(amt_credit) AS count, avg(CAST(amt_credit AS DOUBLE)) AS mean,
       stddev_samp(CAST(amt_credit AS DOUBLE)) AS std, CAST(min(amt_credit) AS DOUBLE) AS min,
       quantile_cont(CAST(amt_credit AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(amt_credit AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amt_credit AS DOUBLE), 0.75) AS p75, CAST(max(amt_credit) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'amt_annuity' AS column_name, count(amt_annuity) AS count, avg(CAST(amt_annuity AS DOUBLE)) AS mean,
       stddev_samp(CAST(amt_annuity AS DOUBLE)) AS std, CAST(min(amt_annuity) AS DOUBLE) AS min,
       quantile_cont(CAST(amt_annuity AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(amt_annuity AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amt_annuity AS DOUBLE), 0.75) AS p75, CAST(max(amt_annuity) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'amt_goods_price' AS column_name, count(amt_goods_price) AS count, avg(CAST(amt_goods_price AS DOUBLE)) AS mean,
       stddev_samp(CAST(amt_goods_price AS DOUBLE)) AS std, CAST(min(amt_goods_price) AS DOUBLE) AS min,
       quantile_cont(CAST(amt_goods_price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(amt_goods_price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amt_goods_price AS DOUBLE), 0.75) AS p75, CAST(max(amt_goods_price) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'days_birth' AS column_name, count(days_birth) AS count, avg(CAST(days_birth AS DOUBLE)) AS mean,
       stddev_samp(CAST(days_birth AS DOUBLE)) AS std, CAST(min(days_birth) AS DOUBLE) AS min,
       quantile_cont(CAST(days_birth AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_birth AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(days_birth AS DOUBLE), 0.75) AS p75, CAST(max(days_birth) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'days_employed' AS column_name, count(days_employed) AS count, avg(CAST(days_employed AS DOUBLE)) AS mean,
       stddev_samp(CAST(days_employed AS DOUBLE)) AS std, CAST(min(days_employed) AS DOUBLE) AS min,
       quantile_cont(CAST(days_employed AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_employed AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(days_employed AS DOUBLE), 0.75) AS p75, CAST(max(days_employed) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'days_registration' AS column_name, count(days_registration) AS count, avg(CAST(days_registration AS DOUBLE)) AS mean,
       stddev_samp(CAST(days_registration AS DOUBLE)) AS std, CAST(min(days_registration) AS DOUBLE) AS min,
       quantile_cont(CAST(days_registration AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_registration AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(days_registration AS DOUBLE), 0.75) AS p75, CAST(max(days_registration) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'days_id_publish' AS column_name, count(days_id_publish) AS count, avg(CAST(days_id_publish AS DOUBLE)) AS mean,
       stddev_samp(CAST(days_id_publish AS DOUBLE)) AS std, CAST(min(days_id_publish) AS DOUBLE) AS min,
       quantile_cont(CAST(days_id_publish AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_id_publish AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(days_id_publish AS DOUBLE), 0.75) AS p75, CAST(max(days_id_publish) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'own_car_age' AS column_name, count(own_car_age) AS count, avg(CAST(own_car_age AS DOUBLE)) AS mean,
       stddev_samp(CAST(own_car_age AS DOUBLE)) AS std, CAST(min(own_car_age) AS DOUBLE) AS min,
       quantile_cont(CAST(own_car_age AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(own_car_age AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(own_car_age AS DOUBLE), 0.75) AS p75, CAST(max(own_car_age) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'region_rating_client' AS column_name, count(region_rating_client) AS count, avg(CAST(region_rating_client AS DOUBLE)) AS mean,
       stddev_samp(CAST(region_rating_client AS DOUBLE)) AS std, CAST(min(region_rating_client) AS DOUBLE) AS min,
       quantile_cont(CAST(region_rating_client AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(region_rating_client AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(region_rating_client AS DOUBLE), 0.75) AS p75, CAST(max(region_rating_client) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'hour_appr_process_start' AS column_name, count(hour_appr_process_start) AS count, avg(CAST(hour_appr_process_start AS DOUBLE)) AS mean,
       stddev_samp(CAST(hour_appr_process_start AS DOUBLE)) AS std, CAST(min(hour_appr_process_start) AS DOUBLE) AS min,
       quantile_cont(CAST(hour_appr_process_start AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(hour_appr_process_start AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(hour_appr_process_start AS DOUBLE), 0.75) AS p75, CAST(max(hour_appr_process_start) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'ext_source_1' AS column_name, count(ext_source_1) AS count, avg(CAST(ext_source_1 AS DOUBLE)) AS mean,
       stddev_samp(CAST(ext_source_1 AS DOUBLE)) AS std, CAST(min(ext_source_1) AS DOUBLE) AS min,
       quantile_cont(CAST(ext_source_1 AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(ext_source_1 AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(ext_source_1 AS DOUBLE), 0.75) AS p75, CAST(max(ext_source_1) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'ext_source_2' AS column_name, count(ext_source_2) AS count, avg(CAST(ext_source_2 AS DOUBLE)) AS mean,
       stddev_samp(CAST(ext_source_2 AS DOUBLE)) AS std, CAST(min(ext_source_2) AS DOUBLE) AS min,
       quantile_cont(CAST(ext_source_2 AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(ext_source_2 AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(ext_source_2 AS DOUBLE), 0.75) AS p75, CAST(max(ext_source_2) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'ext_source_3' AS column_name, count(ext_source_3) AS count, avg(CAST(ext_source_3 AS DOUBLE)) AS mean,
       stddev_samp(CAST(ext_source_3 AS DOUBLE)) AS std, CAST(min(ext_source_3) AS DOUBLE) AS min,
       quantile_cont(CAST(ext_source_3 AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(ext_source_3 AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(ext_source_3 AS DOUBLE), 0.75) AS p75, CAST(max(ext_source_3) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'flag_document_3' AS column_name, count(flag_document_3) AS count, avg(CAST(flag_document_3 AS DOUBLE)) AS mean,
       stddev_samp(CAST(flag_document_3 AS DOUBLE)) AS std, CAST(min(flag_document_3) AS DOUBLE) AS min,
       quantile_cont(CAST(flag_document_3 AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(flag_document_3 AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(flag_document_3 AS DOUBLE), 0.75) AS p75, CAST(max(flag_document_3) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'flag_document_6' AS column_name, count(flag_document_6) AS count, avg(CAST(flag_document_6 AS DOUBLE)) AS mean,
       stddev_samp(CAST(flag_document_6 AS DOUBLE)) AS std, CAST(min(flag_document_6) AS DOUBLE) AS min,
       quantile_cont(CAST(flag_document_6 AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(flag_document_6 AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(flag_document_6 AS DOUBLE), 0.75) AS p75, CAST(max(flag_document_6) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'flag_document_12' AS column_name, count(flag_document_12) AS count, avg(CAST(flag_document_12 AS DOUBLE)) AS mean,
       stddev_samp(CAST(flag_document_12 AS DOUBLE)) AS std, CAST(min(flag_document_12) AS DOUBLE) AS min,
       quantile_cont(CAST(flag_document_12 AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(flag_document_12 AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(flag_document_12 AS DOUBLE), 0.75) AS p75, CAST(max(flag_document_12) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'days_last_phone_change' AS column_name, count(days_last_phone_change) AS count, avg(CAST(days_last_phone_change AS DOUBLE)) AS mean,
       stddev_samp(CAST(days_last_phone_change AS DOUBLE)) AS std, CAST(min(days_last_phone_change) AS DOUBLE) AS min,
       quantile_cont(CAST(days_last_phone_change AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(days_last_phone_change AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(days_last_phone_change AS DOUBLE), 0.75) AS p75, CAST(max(days_last_phone_change) AS DOUBLE) AS max
FROM application_train
UNION ALL
SELECT 'amt_req_credit_bureau_year' AS column_name, count(amt_req_credit_bureau_year) AS count, avg(CAST(amt_req_credit_bureau_year AS DOUBLE)) AS mean,
       stddev_samp(CAST(amt_req_credit_bureau_year AS DOUBLE)) AS std, CAST(min(amt_req_credit_bureau_year) AS DOUBLE) AS min,
       quantile_cont(CAST(amt_req_credit_bureau_year AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(amt_req_credit_bureau_year AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(amt_req_credit_bureau_year AS DOUBLE), 0.75) AS p75, CAST(max(amt_req_credit_bureau_year) AS DOUBLE) AS max
FROM application_train
