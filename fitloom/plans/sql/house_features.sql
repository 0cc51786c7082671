-- Each house's features as one array, after a 1 for the intercept.
SELECT id, price, [1, tax, bath, size]::DOUBLE[] AS features FROM houses
