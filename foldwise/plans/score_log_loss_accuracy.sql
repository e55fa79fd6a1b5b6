-- Cross-entropy and accuracy of p = 1 - ext_source_2 (clipped to [1e-15, 1 - 1e-15]) as the default probability.
WITH scored AS (
    SELECT CAST(target AS DOUBLE) AS y, least(greatest(1.0 - ext_source_2, 1e-15), 1.0 - 1e-15) AS p
    FROM application_train
    WHERE ext_source_2 IS NOT NULL AND target IS NOT NULL
)
SELECT count(*) AS rows,
       -avg(y * ln(p) + (1.0 - y) * ln(1.0 - p)) AS log_loss,
       avg(CASE WHEN (CASE WHEN p > 0.5 THEN 1.0 ELSE 0.0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy
FROM scored
