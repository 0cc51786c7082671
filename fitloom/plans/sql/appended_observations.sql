-- The x-y pairs, followed by the census hours and earnings as further pairs.
SELECT x, y FROM xy_pairs UNION ALL SELECT hours, earns FROM census
