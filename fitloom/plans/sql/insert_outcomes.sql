-- What becomes of each insert request under the primary key of the texts.
SELECT insert_no,
       id,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN id IN (SELECT id FROM texts) THEN 'exists'
            WHEN insert_no = min(insert_no) OVER (PARTITION BY id) THEN 'inserted'
            ELSE 'duplicate' END AS status
FROM (SELECT DISTINCT insert_no, id FROM text_inserts)
