-- The sum of all entries of each row's two arrays.
SELECT id, if(array1 IS NULL OR array2 IS NULL, NULL, coalesce(list_sum(array1 || array2), 0))::DOUBLE AS total
FROM array_pairs
