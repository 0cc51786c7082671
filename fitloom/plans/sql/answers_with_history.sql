-- All but the bucket of each row, which is Spark's to choose.
WITH persons AS (
    SELECT person_id, count(*) AS old_rows, avg(earns) AS old_mean
    FROM census
    WHERE loaded_on IS NULL OR loaded_on < DATE '2024-12-01'
    GROUP BY person_id
)
SELECT c.person_id, loaded_on, earns, coalesce(old_rows, 0) AS old_rows, old_mean
FROM census c LEFT JOIN persons p ON c.person_id IS NOT DISTINCT FROM p.person_id
