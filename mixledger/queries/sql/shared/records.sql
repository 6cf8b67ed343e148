-- Every distinct CSV record with its cells and the reason to reject it, if any.
layouts AS (
    SELECT table_name, column_name, ordinal_position AS place, data_type,
           column_name IN ('date', 'artist_genre') OR ordinal_position = 1
               OR (table_name, column_name) = ('dim_track_artists', 'track_artist_id') AS is_key
    FROM information_schema.columns
    WHERE starts_with(table_name, 'dim_') OR starts_with(table_name, 'fact_')
), split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') THEN [
               nullif(if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw), '')
               FOR raw IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
           ] ELSE [] END AS cells
    FROM (SELECT DISTINCT * FROM extract_lines)
), checked_cells AS (
    SELECT s.*, l.place, l.column_name, s.cells[l.place] AS cell, l.is_key AND cell IS NULL AS no_key,
           cell IS NOT NULL AND NOT CASE l.data_type
               WHEN 'VARCHAR' THEN true
               WHEN 'INTEGER' THEN regexp_full_match(cell, '-?\d+(\.0)?')
                   AND TRY_CAST(cell AS INTEGER) IS NOT NULL
               WHEN 'DATE' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                   AND TRY_CAST(cell AS DATE) IS NOT NULL
               ELSE
-- include: is_timestamp cell
           END AS bad
    FROM split s LEFT JOIN layouts l USING (table_name)
), checked AS (
    SELECT table_name, playlist_id, ds, ts, line_no, line, cells, count(place) AS width,
           arg_min(column_name, place) FILTER (no_key) AS null_column,
           arg_min(column_name, place) FILTER (bad) AS bad_column
    FROM checked_cells GROUP BY ALL
), records AS MATERIALIZED (
    SELECT *, CASE WHEN width = 0 THEN 'unknown_table' WHEN width <> len(cells) THEN 'cell_count'
                   WHEN null_column IS NOT NULL THEN 'null_key'
                   WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM checked
)
