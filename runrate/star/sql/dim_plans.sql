-- The plans with all their typed columns.
SELECT * EXCLUDE record FROM ${typed_plans(raw_plans)}
