-- Tax and size as a coordinate with one decimal place, and None for a missing number.
SELECT '(' || coalesce(tax || '.0', 'None') || ', ' || coalesce(size || '.0', 'None') || ')' AS coord, tax, size
FROM houses
