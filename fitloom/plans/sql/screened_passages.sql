-- Every stored and requested passage with the first constraint that it breaks. Stored ones claim their id first.
WITH offered AS (
    SELECT 0 AS batch, 0 AS insert_no, id, words FROM texts
    UNION ALL
    SELECT 1, insert_no, id, words FROM text_inserts
), marked AS (
    SELECT *,
           CASE WHEN id IS NULL THEN 'id_not_null'
                WHEN words IS NULL THEN 'words_not_null'
                WHEN replace(words, ' ', '') = '' THEN 'not_blank' END AS fault
    FROM offered
)
SELECT id, words, coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'primary_key' END) AS broken_constraint
FROM marked
WINDOW rivals AS (PARTITION BY id, fault ORDER BY batch, insert_no, words)
