WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), placed AS (
    SELECT doc_id, len(w) AS n_words, unnest(w) AS word, unnest(range(len(w))) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
                     lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(0, n_words - 5)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common.n >= 75 * (x.n + y.n - common.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
