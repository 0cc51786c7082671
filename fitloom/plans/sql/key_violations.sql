-- Null and repeated values in the first column of each keyed table.
WITH keys AS (
    SELECT 'census' AS table_name, person_id AS id FROM census
    UNION ALL SELECT 'houses', id FROM houses
    UNION ALL SELECT 'patients', id FROM patients
    UNION ALL SELECT 'array_pairs', id FROM array_pairs
    UNION ALL SELECT 'point_samples', pid FROM point_samples
    UNION ALL SELECT 'texts', id FROM texts
),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, id) AS copy_no FROM keys
)
SELECT table_name,
       count(copy_no) AS num_rows,
       count(copy_no) - count(id) AS null_keys,
       count(id) FILTER (copy_no = 2) AS repeated_keys,
       count(id) FILTER (copy_no > 1) AS surplus_rows,
       null_keys = 0 AS not_null_ok,
       null_keys = 0 AND repeated_keys = 0 AS primary_key_ok
FROM unnest(['census', 'houses', 'patients', 'array_pairs', 'point_samples', 'texts']) AS names(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
