-- The waiting house lines, with their values if they are good.
WITH cut AS (
    SELECT line_id,
           [trim(f, ' ') FOR f IN string_split(regexp_extract(row_text, '^ *\((.*)\) *$', 1), ',')] AS fields
    FROM value_rows
    WHERE table_name = 'houses'
),
good AS (
    SELECT *
    FROM cut
    WHERE len(fields) = 7 AND list_bool_and(list_transform(fields, lambda f, place:
        regexp_full_match(f, '[Nn][Uu][Ll][Ll]') OR CASE place
            WHEN 1 THEN regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS BIGINT) IS NOT NULL
            WHEN 4 THEN regexp_full_match(f, '[+-]?[0-9]+(\.[0-9]+)?')
                        AND coalesce(isfinite(try_cast(f AS DOUBLE)), false)
            ELSE regexp_full_match(f, '[+-]?[0-9]+') AND try_cast(f AS INTEGER) IS NOT NULL END))
)
SELECT line_id,
       good.fields IS NOT NULL AS accepted,
       try_cast(good.fields[1] AS BIGINT) AS id,
       try_cast(good.fields[2] AS INTEGER) AS tax,
       try_cast(good.fields[3] AS INTEGER) AS bedroom,
       try_cast(good.fields[4] AS DOUBLE) AS bath,
       try_cast(good.fields[5] AS INTEGER) AS price,
       try_cast(good.fields[6] AS INTEGER) AS size,
       try_cast(good.fields[7] AS INTEGER) AS lot
FROM cut LEFT JOIN good USING (line_id)
