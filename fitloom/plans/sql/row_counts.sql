-- The number of rows in each source table.
SELECT 'census' AS table_name, count(*) AS num_rows FROM census
UNION ALL SELECT 'houses', count(*) FROM houses
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'xy_pairs', count(*) FROM xy_pairs
UNION ALL SELECT 'array_pairs', count(*) FROM array_pairs
UNION ALL SELECT 'point_samples', count(*) FROM point_samples
UNION ALL SELECT 'texts', count(*) FROM texts
