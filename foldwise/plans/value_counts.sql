-- Ranked frequency and share of every non-null value of every string column of the training applicants.
WITH long AS (
    UNPIVOT (
        SELECT name_contract_type, code_gender, flag_own_car, flag_own_realty, name_type_suite,
               name_income_type, name_education_type, name_family_status, organization_type,
               occupation_type, weekday_appr_process_start, emergencystate_mode
        FROM application_train
    ) ON COLUMNS(*) INTO NAME column_name VALUE value
), counted AS (
    SELECT column_name, value, count(*) AS frequency FROM long GROUP BY column_name, value
)
SELECT column_name, value, frequency,
       frequency / sum(frequency) OVER (PARTITION BY column_name) AS share,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) AS INTEGER) AS rank
FROM counted
