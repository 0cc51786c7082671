-- Statistics over the non-null elements of each first array.
SELECT id,
       list_min(array1) AS min_value,
       list_max(array1) AS max_value,
       list_avg(array1) AS mean_value,
       list_stddev_samp([e::BIGINT - list_min(array1) FOR e IN array1]) AS stddev_value
FROM array_pairs
