-- Label codes (code-point order of the values over the whole table, nulls as NA) of the
-- prior-application strings, summed, counted and averaged per applicant.
WITH coded AS (
    SELECT sk_id_curr,
           dense_rank() OVER (ORDER BY coalesce(name_contract_type, 'NA')) - 1 AS name_contract_type,
           dense_rank() OVER (ORDER BY coalesce(name_contract_status, 'NA')) - 1 AS name_contract_status,
           dense_rank() OVER (ORDER BY coalesce(name_payment_type, 'NA')) - 1 AS name_payment_type,
           dense_rank() OVER (ORDER BY coalesce(code_reject_reason, 'NA')) - 1 AS code_reject_reason,
           dense_rank() OVER (ORDER BY coalesce(name_client_type, 'NA')) - 1 AS name_client_type,
           dense_rank() OVER (ORDER BY coalesce(channel_type, 'NA')) - 1 AS channel_type
    FROM previous_application
)
SELECT sk_id_curr,
       CAST(sum(name_contract_type) AS BIGINT) AS previous_name_contract_type_sum, count(*) AS previous_name_contract_type_count,
       sum(name_contract_type) / count(*) AS previous_name_contract_type_mean,
       CAST(sum(name_contract_status) AS BIGINT) AS previous_name_contract_status_sum, count(*) AS previous_name_contract_status_count,
       sum(name_contract_status) / count(*) AS previous_name_contract_status_mean,
       CAST(sum(name_payment_type) AS BIGINT) AS previous_name_payment_type_sum, count(*) AS previous_name_payment_type_count,
       sum(name_payment_type) / count(*) AS previous_name_payment_type_mean,
       CAST(sum(code_reject_reason) AS BIGINT) AS previous_code_reject_reason_sum, count(*) AS previous_code_reject_reason_count,
       sum(code_reject_reason) / count(*) AS previous_code_reject_reason_mean,
       CAST(sum(name_client_type) AS BIGINT) AS previous_name_client_type_sum, count(*) AS previous_name_client_type_count,
       sum(name_client_type) / count(*) AS previous_name_client_type_mean,
       CAST(sum(channel_type) AS BIGINT) AS previous_channel_type_sum, count(*) AS previous_channel_type_count,
       sum(channel_type) / count(*) AS previous_channel_type_mean
FROM coded
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
