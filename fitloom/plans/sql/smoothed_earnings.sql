-- After 400 steps a value weighs less than 1e-18, so each level is worked out from the latest 400 alone.
WITH steps AS (
    SELECT district_id, person_id, surveyed_at, earns,
           row_number() OVER (PARTITION BY district_id ORDER BY surveyed_at, person_id NULLS LAST, earns) AS step_no
    FROM census
    WHERE surveyed_at IS NOT NULL AND earns IS NOT NULL
), recent AS (
    SELECT *, list(earns::DOUBLE) OVER (PARTITION BY district_id ORDER BY step_no ROWS 400 PRECEDING) AS latest
    FROM steps
)
SELECT district_id, step_no, person_id, surveyed_at, earns,
       list_reduce(latest, lambda level, x: 0.9::DOUBLE * level + 0.1::DOUBLE * x) AS smoothed
FROM recent
