SELECT id, words
FROM texts
WHERE id IN (SELECT id FROM text_inserts)
