WITH
-- include: archived_rows
SELECT table_name, entity_id, rows_archived FROM archived_rows
