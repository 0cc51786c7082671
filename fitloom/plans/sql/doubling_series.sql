-- Rows (i, i, 2i), as many as the census has.
SELECT row_number() OVER () AS rownum, rownum AS x, 2 * rownum AS y FROM census
