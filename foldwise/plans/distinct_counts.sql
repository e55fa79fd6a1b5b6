-- Distinct non-null values of every column of the training applicants, and that count plus one when a null occurs.
SELECT 'sk_id_curr' AS column_name, count(DISTINCT sk_id_curr) AS distinct_values,
       count(DISTINCT sk_id_curr) + CAST(count(*) > count(sk_id_curr) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'target' AS column_name, count(DISTINCT target) AS distinct_values,
       count(DISTINCT target) + CAST(count(*) > count(target) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'name_contract_type' AS column_name, count(DISTINCT name_contract_type) AS distinct_values,
       count(DISTINCT name_contract_type) + CAST(count(*) > count(name_contract_type) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'code_gender' AS column_name, count(DISTINCT code_gender) AS distinct_values,
       count(DISTINCT code_gender) + CAST(count(*) > count(code_gender) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'flag_own_car' AS column_name, count(DISTINCT flag_own_car) AS distinct_values,
       count(DISTINCT flag_own_car) + CAST(count(*) > count(flag_own_car) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'flag_own_realty' AS column_name, count(DISTINCT flag_own_realty) AS distinct_values,
       count(DISTINCT flag_own_realty) + CAST(count(*) > count(flag_own_realty) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'cnt_children' AS column_name, count(DISTINCT cnt_children) AS distinct_values,
       count(DISTINCT cnt_children) + CAST(count(*) > count(cnt_children) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'amt_income_total' AS column_name, count(DISTINCT amt_income_total) AS distinct_values,
       count(DISTINCT amt_income_total) + CAST(count(*) > count(amt_income_total) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'amt_credit' AS column_name, count(DISTINCT amt_credit) AS distinct_values,
       count(DISTINCT amt_credit) + CAST(count(*) > count(amt_credit) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'amt_annuity' AS column_name, count(DISTINCT amt_annuity) AS distinct_values,
       count(DISTINCT amt_annuity) + CAST(count(*) > count(amt_annuity) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'amt_goods_price' AS column_name, count(DISTINCT amt_goods_price) AS distinct_values,
       count(DISTINCT amt_goods_price) + CAST(count(*) > count(amt_goods_price) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'name_type_suite' AS column_name, count(DISTINCT name_type_suite) AS distinct_values,
       count(DISTINCT name_type_suite) + CAST(count(*) > count(name_type_suite) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'name_income_type' AS column_name, count(DISTINCT name_income_type) AS distinct_values,
       count(DISTINCT name_income_type) + CAST(count(*) > count(name_income_type) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'name_education_type' AS column_name, count(DISTINCT name_education_type) AS distinct_values,
       count(DISTINCT name_education_type) + CAST(count(*) > count(name_education_type) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'name_family_status' AS column_name, count(DISTINCT name_family_status) AS distinct_values,
       count(DISTINCT name_family_status) + CAST(count(*) > count(name_family_status) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'organization_type' AS column_name, count(DISTINCT organization_type) AS distinct_values,
       count(DISTINCT organization_type) + CAST(count(*) > count(organization_type) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'occupation_type' AS column_name, count(DISTINCT occupation_type) AS distinct_values,
       count(DISTINCT occupation_type) + CAST(count(*) > count(occupation_type) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'days_birth' AS column_name, count(DISTINCT days_birth) AS distinct_values,
       count(DISTINCT days_birth) + CAST(count(*) > count(days_birth) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'days_employed' AS column_name, count(DISTINCT days_employed) AS distinct_values,
       count(DISTINCT days_employed) + CAST(count(*) > count(days_employed) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'days_registration' AS column_name, count(DISTINCT days_registration) AS distinct_values,
       count(DISTINCT days_registration) + CAST(count(*) > count(days_registration) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'days_id_publish' AS column_name, count(DISTINCT days_id_publish) AS distinct_values,
       count(DISTINCT days_id_publish) + CAST(count(*) > count(days_id_publish) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'own_car_age' AS column_name, count(DISTINCT own_car_age) AS distinct_values,
       count(DISTINCT own_car_age) + CAST(count(*) > count(own_car_age) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'region_rating_client' AS column_name, count(DISTINCT region_rating_client) AS distinct_values,
       count(DISTINCT region_rating_client) + CAST(count(*) > count(region_rating_client) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'weekday_appr_process_start' AS column_name, count(DISTINCT weekday_appr_process_start) AS distinct_values,
       count(DISTINCT weekday_appr_process_start) + CAST(count(*) > count(weekday_appr_process_start) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'hour_appr_process_start' AS column_name, count(DISTINCT hour_appr_process_start) AS distinct_values,
       count(DISTINCT hour_appr_process_start) + CAST(count(*) > count(hour_appr_process_start) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'ext_source_1' AS column_name, count(DISTINCT ext_source_1) AS distinct_values,
       count(DISTINCT ext_source_1) + CAST(count(*) > count(ext_source_1) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'ext_source_2' AS column_name, count(DISTINCT ext_source_2) AS distinct_values,
       count(DISTINCT ext_source_2) + CAST(count(*) > count(ext_source_2) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'ext_source_3' AS column_name, count(DISTINCT ext_source_3) AS distinct_values,
       count(DISTINCT ext_source_3) + CAST(count(*) > count(ext_source_3) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'flag_document_3' AS column_name, count(DISTINCT flag_document_3) AS distinct_values,
       count(DISTINCT flag_document_3) + CAST(count(*) > count(flag_document_3) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'flag_document_6' AS column_name, count(DISTINCT flag_document_6) AS distinct_values,
       count(DISTINCT flag_document_6) + CAST(count(*) > count(flag_document_6) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'flag_document_12' AS column_name, count(DISTINCT flag_document_12) AS distinct_values,
       count(DISTINCT flag_document_12) + CAST(count(*) > count(flag_document_12) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'days_last_phone_change' AS column_name, count(DISTINCT days_last_phone_change) AS distinct_values,
       count(DISTINCT days_last_phone_change) + CAST(count(*) > count(days_last_phone_change) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'amt_req_credit_bureau_year' AS column_name, count(DISTINCT amt_req_credit_bureau_year) AS distinct_values,
       count(DISTINCT amt_req_credit_bureau_year) + CAST(count(*) > count(amt_req_credit_bureau_year) AS BIGINT) AS distinct_with_null
FROM application_train
UNION ALL
SELECT 'emergencystate_mode' AS column_name, count(DISTINCT emergencystate_mode) AS distinct_values,
       count(DISTINCT emergencystate_mode) + CAST(count(*) > count(emergencystate_mode) AS BIGINT) AS distinct_with_null
FROM application_train
