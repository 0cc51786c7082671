-- How many groups and rows each of the standing regression models learns from.
WITH sales AS (
    SELECT bedroom FROM houses WHERE isfinite(bath) AND price IS NOT NULL AND tax IS NOT NULL AND size IS NOT NULL
),
runs(model, method, label, num_groups, num_rows_used, num_rows) AS (
    SELECT 'census_linregr', 'linregr', 'earns', 1, count(earns::BIGINT + hours + bachelor + married), count(*)
    FROM census
    UNION ALL
    SELECT 'houses_linregr', 'linregr', 'price', 1, (SELECT count(*) FROM sales), count(*) FROM houses
    UNION ALL
    SELECT 'houses_linregr_bedroom', 'linregr', 'price',
           (SELECT count(*) FROM (SELECT DISTINCT bedroom FROM sales)), (SELECT count(*) FROM sales), count(*)
    FROM houses
    UNION ALL
    SELECT 'patients_logregr', 'logregr', 'second_attack', 1,
           count(treatment::BIGINT + trait_anxiety) FILTER (second_attack IN (0, 1)), count(*)
    FROM patients
)
SELECT * EXCLUDE (num_rows), num_rows - num_rows_used AS num_rows_skipped FROM runs
