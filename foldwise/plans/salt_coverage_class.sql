-- Foreground share of each training mask and its coverage class ceil(10 * share).
SELECT id,
       len(list_filter(mask, lambda v: v <> 0)) / (height * width) AS coverage,
       CAST(ceil(10.0 * len(list_filter(mask, lambda v: v <> 0)) / (height * width)) AS INTEGER) AS coverage_class
FROM salt_images
WHERE split = 'train' AND mask IS NOT NULL
