-- The sum of all taxes and all bedroom counts.
SELECT (coalesce(sum(tax), 0) + coalesce(sum(bedroom), 0))::DOUBLE AS total, count(*) AS num_rows FROM houses
