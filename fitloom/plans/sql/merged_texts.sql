-- The texts, and for each new id the earliest request to insert it.
SELECT id, words FROM texts
UNION ALL
SELECT id, words
FROM text_inserts ANTI JOIN texts USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY insert_no) = 1
