-- The waiting patient lines, with their values if they are well-formed and have an id.
WITH cut AS (
    SELECT line_id,
           [trim(f, ' ') FOR f IN string_split(regexp_extract(row_text, '^ *\((.*)\) *$', 1), ',')] AS fields
    FROM value_rows
    WHERE table_name = 'patients'
),
judged AS (
    SELECT line_id,
           len(fields) = 4 AND list_bool_and(list_transform(fields, lambda f, place:
               regexp_full_match(f, '[Nn][Uu][Ll][Ll]') OR (regexp_full_match(f, '[+-]?[0-9]+')
               AND if(place = 1, try_cast(f AS BIGINT), try_cast(f AS INTEGER)) IS NOT NULL))) AS well_formed,
           CASE WHEN well_formed AND try_cast(fields[1] AS BIGINT) IS NOT NULL THEN fields END AS loaded
    FROM cut
)
SELECT line_id,
       CASE WHEN loaded IS NOT NULL THEN 'loaded' WHEN well_formed THEN 'null_id' ELSE 'malformed' END AS status,
       try_cast(loaded[1] AS BIGINT) AS id,
       try_cast(loaded[2] AS INTEGER) AS second_attack,
       try_cast(loaded[3] AS INTEGER) AS treatment,
       try_cast(loaded[4] AS INTEGER) AS trait_anxiety
FROM judged
