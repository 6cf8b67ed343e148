-- The table <1> after an upsert of batch on the key <2>.
upserted AS (
    SELECT * EXCLUDE (turn), CASE
               WHEN turn = 0 THEN 'kept'
               WHEN min(turn) OVER (PARTITION BY <2>) = 0 THEN 'updated'
               ELSE 'inserted' END AS action
    FROM (SELECT *, 0 AS turn FROM <1> UNION ALL SELECT * FROM batch)
    QUALIFY row_number() OVER (PARTITION BY <2> ORDER BY turn DESC) = 1
)
