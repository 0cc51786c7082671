-- Every patient row with the first constraint that it breaks. Of the sound rows with one id, the lowest stays.
WITH marked AS (
    SELECT id, second_attack, treatment, trait_anxiety,
           CASE WHEN id IS NULL THEN 'id_not_null'
                WHEN second_attack IS NULL THEN 'second_attack_not_null'
                WHEN second_attack NOT IN (0, 1) THEN 'known_label'
                WHEN treatment NOT IN (0, 1) THEN 'known_treatment'
                WHEN trait_anxiety NOT BETWEEN 20 AND 80 THEN 'anxiety_on_scale' END AS fault
    FROM patients
)
SELECT id, second_attack, treatment, trait_anxiety,
       coalesce(fault, CASE WHEN row_number() OVER rivals > 1 THEN 'primary_key' END) AS broken_constraint
FROM marked
WINDOW rivals AS (PARTITION BY id, fault ORDER BY second_attack, treatment NULLS FIRST, trait_anxiety NULLS FIRST)
