WITH
-- include: records
SELECT table_name, playlist_id, ds, ts, line_no, line, reason,
       CASE reason WHEN 'null_key' THEN null_column WHEN 'bad_value' THEN bad_column END AS column_name
FROM records WHERE reason IS NOT NULL
