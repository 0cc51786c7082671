-- Each row's arrays added and subtracted place by place.
SELECT id,
       CASE WHEN array1 IS NULL OR array2 IS NULL THEN 'null_array'
            WHEN len(array1) != len(array2) THEN 'unequal'
            ELSE 'ok' END AS status,
       if(status = 'ok', [pair[1]::BIGINT + pair[2] FOR pair IN list_zip(array1, array2)], NULL) AS added,
       if(status = 'ok', [pair[1]::BIGINT - pair[2] FOR pair IN list_zip(array1, array2)], NULL) AS subtracted
FROM array_pairs
