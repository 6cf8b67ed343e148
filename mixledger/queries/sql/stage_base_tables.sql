WITH
-- include: staged_keys
SELECT * FROM staged_keys
