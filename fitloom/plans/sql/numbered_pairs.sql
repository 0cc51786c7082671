-- The x-y pairs, numbered in ascending order.
SELECT row_number() OVER (ORDER BY x NULLS LAST, y NULLS LAST) AS rownum, x, y FROM xy_pairs
