-- The waiting lines with two arrays in brace notation, with their values if they are good.
WITH patterns AS (
    SELECT ' *(?:[Nn][Uu][Ll][Ll]|[+-]?[0-9]+) *' AS literal,
           ' *([Nn][Uu][Ll][Ll]|'' *\{(?: *|' || literal || '(?:,' || literal || ')*)\} *'') *' AS braces
),
cut AS (
    SELECT line_id,
           regexp_full_match(row_text, ' *\(' || literal || ',' || braces || ',' || braces || '\) *') AS shaped,
           regexp_extract_all(row_text, '''[^'']*''|[^ ,()]+') AS fields,
           [regexp_extract_all(lower(f), '[-+0-9nul]+') FOR f IN fields] AS literals
    FROM value_rows, patterns
    WHERE table_name = 'array_pairs'
),
good AS (
    SELECT line_id,
           true AS accepted,
           try_cast(fields[1] AS BIGINT) AS id,
           if(lower(fields[2]) = 'null', NULL, try_cast(literals[2] AS INTEGER[])) AS array1,
           if(lower(fields[3]) = 'null', NULL, try_cast(literals[3] AS INTEGER[])) AS array2
    FROM cut
    WHERE shaped
      AND (id IS NOT NULL OR lower(fields[1]) = 'null')
      AND len([e FOR e IN literals[2] || literals[3] IF e != 'null' AND try_cast(e AS INTEGER) IS NULL]) = 0
)
SELECT line_id, coalesce(accepted, false) AS accepted, id, array1, array2
FROM cut LEFT JOIN good USING (line_id)
