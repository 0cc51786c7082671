-- The mean of the complete embeddings of each label.
WITH elements AS (
    SELECT label, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS element
    FROM embeddings
    WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64
)
SELECT label, num_rows, list(mean ORDER BY place) AS centroid
FROM (SELECT label, place, count(*) AS num_rows, avg(element) AS mean FROM elements GROUP BY ALL)
GROUP BY ALL
