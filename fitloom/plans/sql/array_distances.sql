-- The squared Euclidean distance between each row's arrays, if they are equally long and hold no null.
SELECT id,
       CASE WHEN len(array1) = len(array2) AND list_count(array1) + list_count(array2) = 2 * len(array1)
            THEN coalesce(list_sum([(pair[1]::DOUBLE - pair[2]) ** 2 FOR pair IN list_zip(array1, array2)]), 0)
       END AS distance
FROM array_pairs
