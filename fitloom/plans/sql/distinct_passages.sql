-- Stored and incoming passages without repeats.
SELECT id, words FROM texts UNION SELECT id, words FROM text_inserts
