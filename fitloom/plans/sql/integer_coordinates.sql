-- Tax and size as a coordinate; null if either is.
SELECT '(' || tax || ', ' || size || ')' AS coord, tax, size FROM houses
