-- Per training image: pixels foreground in both the thresholded logits (> 0) and the mask, in either,
-- their ratio, and the share of the cutoffs 0.50, 0.55, ..., 0.95 that the ratio strictly exceeds.
WITH counts AS (
    SELECT id,
           len(list_filter(generate_series(1, len(mask)), lambda i: logits[i] > 0 AND mask[i] <> 0)) AS intersection,
           len(list_filter(generate_series(1, len(mask)), lambda i: logits[i] > 0 OR mask[i] <> 0)) AS union_px
    FROM salt_images
    WHERE split = 'train' AND mask IS NOT NULL
)
SELECT id, intersection, union_px,
       CASE WHEN union_px > 0 THEN intersection / union_px END AS iou,
       CASE WHEN union_px = 0 THEN 1.0
            ELSE len(list_filter(range(10, 20), lambda j: 20 * intersection > j * union_px)) / 10.0 END AS score
FROM counts
