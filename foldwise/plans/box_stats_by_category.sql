-- Box-plot statistics of the credit amount per education level of the training applicants.
WITH vals AS (
    SELECT name_education_type AS category, CAST(amt_credit AS DOUBLE) AS v
    FROM application_train
    WHERE name_education_type IS NOT NULL AND amt_credit IS NOT NULL
), quartiles AS (
    SELECT category, count(*) AS n,
           quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
    FROM vals
    GROUP BY category
)
SELECT q.category, q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v.v) FILTER (WHERE v.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.v) FILTER (WHERE v.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM quartiles q JOIN vals v ON q.category = v.category
GROUP BY q.category, q.n, q.q1, q.median, q.q3
