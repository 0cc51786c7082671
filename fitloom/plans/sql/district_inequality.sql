WITH districts AS (
    SELECT district_id, count(*) AS num_rows FROM census GROUP BY district_id
), ranked AS (
    SELECT district_id, earns,
           row_number() OVER (PARTITION BY district_id ORDER BY earns) AS place,
           count(*) OVER (PARTITION BY district_id) AS n,
           count(*) OVER (PARTITION BY district_id, earns) AS times
    FROM census
    WHERE earns > 0
), measures AS (
    SELECT district_id, count(*) AS num_earners,
           sum((2 * place - n - 1) * earns::HUGEINT) / (count(*) * sum(earns)) AS gini,
           first(earns ORDER BY times DESC, earns) AS mode_earns
    FROM ranked
    GROUP BY district_id
)
SELECT d.district_id, num_rows, coalesce(num_earners, 0) AS num_earners, gini, mode_earns
FROM districts d LEFT JOIN measures m ON d.district_id IS NOT DISTINCT FROM m.district_id
