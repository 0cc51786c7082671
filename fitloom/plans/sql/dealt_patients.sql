-- The patients, dealt in ascending order into 15 groups.
SELECT row_number() OVER (
           ORDER BY id, second_attack NULLS LAST, treatment NULLS LAST, trait_anxiety NULLS LAST
       ) AS rownum,
       (rownum % 15)::INTEGER AS groupnum,
       *
FROM patients
