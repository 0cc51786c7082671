-- The twenty commonest words of each part of speech.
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
),
likeliest AS (
    SELECT lower(word) AS folded, pos
    FROM pos_lexicon
    WHERE pos IS NOT NULL
    GROUP BY lower(word), pos
    QUALIFY row_number() OVER (PARTITION BY lower(word) ORDER BY sum(coalesce(freq, 0)) DESC, pos) = 1
),
tagged AS (
    SELECT id, word_no, word, coalesce(pos, if(regexp_full_match(word, '[0-9]+'), 'CD', 'NN')) AS pos
    FROM tokens LEFT JOIN likeliest ON lower(word) = folded
)
SELECT pos, row_number() OVER (PARTITION BY pos ORDER BY num_tokens DESC, word)::INTEGER AS rank_no, word, num_tokens
FROM (SELECT pos, lower(word) AS word, count(*) AS num_tokens FROM tagged GROUP BY 1, 2)
QUALIFY rank_no <= 20
