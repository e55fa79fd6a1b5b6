-- Training and test applicants stacked by column name, with each row's split.
SELECT sk_id_curr, split, target, * EXCLUDE (sk_id_curr, split, target)
FROM (
    SELECT *, 'train' AS split FROM application_train
    UNION ALL BY NAME
    SELECT *, 'test' AS split FROM application_test
)
