-- The census by district and person.
SELECT * FROM census ORDER BY district_id NULLS LAST, person_id NULLS LAST
