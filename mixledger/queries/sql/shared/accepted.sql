-- The good records of the tables like <1>, with their stamp and their turn in load order.
-- include: records
, accepted AS MATERIALIZED (
    SELECT *, regexp_replace(cells[-1], '(Z|[+-]\d\d:\d\d)$', '')::TIMESTAMP AS stamp,
           row_number() OVER (ORDER BY ds, ts, playlist_id, line_no) AS turn
    FROM records WHERE reason IS NULL AND table_name LIKE '<1>'
)
