-- Default rate of training applicants per right-closed five-year age band, 20 to 70.
WITH aged AS (
    SELECT -days_birth / 365.0 AS age, target
    FROM application_train
    WHERE target IS NOT NULL
), banded AS (
    SELECT CAST(ceil((age - 20.0) / 5.0) AS INTEGER) - 1 AS band, age, target
    FROM aged
    WHERE age > 20.0 AND age <= 70.0
)
SELECT band,
       20.0 + 5.0 * band AS lo,
       25.0 + 5.0 * band AS hi,
       count(*) AS applicants,
       count(*) FILTER (WHERE target = 1) AS defaults,
       (count(*) FILTER (WHERE target = 1)) / count(*) AS default_rate,
       avg(age) AS mean_age
FROM banded
GROUP BY band
