-- External scores and car age of both applicant tables, missing values filled with the training means.
WITH means AS (
    SELECT avg(ext_source_1) AS m1, avg(ext_source_2) AS m2, avg(ext_source_3) AS m3, avg(own_car_age) AS m4
    FROM application_train
), stacked AS (
    SELECT sk_id_curr, 'train' AS split, ext_source_1, ext_source_2, ext_source_3, own_car_age FROM application_train
    UNION ALL
    SELECT sk_id_curr, 'test' AS split, ext_source_1, ext_source_2, ext_source_3, own_car_age FROM application_test
)
SELECT sk_id_curr, split,
       coalesce(ext_source_1, m1) AS ext_source_1,
       coalesce(ext_source_2, m2) AS ext_source_2,
       coalesce(ext_source_3, m3) AS ext_source_3,
       coalesce(own_car_age, m4) AS own_car_age
FROM stacked, means
