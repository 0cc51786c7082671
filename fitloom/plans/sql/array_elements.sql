-- Each row's arrays side by side, one row per place.
SELECT id,
       unnest(generate_series(1, greatest(len(array1), len(array2))))::INTEGER AS element_no,
       unnest(array1) AS value1,
       unnest(array2) AS value2
FROM array_pairs
WHERE array1 IS NOT NULL AND array2 IS NOT NULL
