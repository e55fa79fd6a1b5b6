-- Amount columns of both applicant tables scaled by training mean and population standard deviation.
WITH stats AS (
    SELECT avg(amt_income_total) AS m1, stddev_pop(amt_income_total) AS s1,
           avg(amt_credit) AS m2, stddev_pop(amt_credit) AS s2,
           avg(amt_annuity) AS m3, stddev_pop(amt_annuity) AS s3,
           avg(amt_goods_price) AS m4, stddev_pop(amt_goods_price) AS s4
    FROM application_train
), stacked AS (
    SELECT sk_id_curr, 'train' AS split, amt_income_total, amt_credit, amt_annuity, amt_goods_price FROM application_train
    UNION ALL
    SELECT sk_id_curr, 'test' AS split, amt_income_total, amt_credit, amt_annuity, amt_goods_price FROM application_test
)
SELECT sk_id_curr, split,
       CASE WHEN s1 = 0 THEN amt_income_total - m1 ELSE (amt_income_total - m1) / s1 END AS amt_income_total,
       CASE WHEN s2 = 0 THEN amt_credit - m2 ELSE (amt_credit - m2) / s2 END AS amt_credit,
       CASE WHEN s3 = 0 THEN amt_annuity - m3 ELSE (amt_annuity - m3) / s3 END AS amt_annuity,
       CASE WHEN s4 = 0 THEN amt_goods_price - m4 ELSE (amt_goods_price - m4) / s4 END AS amt_goods_price
FROM stacked, stats
