-- The least-squares line of each row's second array on its first, from exact integer sums.
WITH pairs AS (
    SELECT row_number() OVER () AS row_no, id, unnest(array1)::HUGEINT AS x, unnest(array2)::HUGEINT AS y
    FROM array_pairs
    WHERE len(array1) = len(array2)
),
sums AS (
    SELECT id, count(*) AS n, sum(x) AS sx, sum(y) AS sy, sum(x * x) AS sxx, sum(x * y) AS sxy
    FROM pairs
    WHERE x IS NOT NULL AND y IS NOT NULL
    GROUP BY row_no, id
    HAVING min(x) < max(x)
)
SELECT id,
       unnest(['(Intercept)', 'array1']) AS variable,
       unnest([sy * sxx - sx * sxy, n * sxy - sx * sy])::DOUBLE / (n * sxx - sx * sx)::DOUBLE AS coef_est,
       n::INTEGER AS num_pairs
FROM sums
