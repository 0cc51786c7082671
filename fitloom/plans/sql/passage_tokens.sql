-- The word and punctuation tokens of every passage.
WITH split AS (
    -- The break is made twice, since one n't may directly follow another.
    SELECT id,
           regexp_extract_all(
               regexp_replace(regexp_replace(words, '(\pL)n''t', '\1 n''t', 'g'), '(\pL)n''t', '\1 n''t', 'g'),
               '[\pL\pN]+(?:''\pL+)*|[^\pZ\pC]') AS words
    FROM texts
),
tokens AS (
    SELECT id, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word FROM split
)
SELECT * FROM tokens
