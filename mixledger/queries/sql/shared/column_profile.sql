-- The profile of every column of the table <1>.
SELECT '<1>' AS table_name, column_name, (SELECT count(*) FROM <1>) AS row_count,
       (SELECT count(*) FROM <1>) - coalesce(sum(copies), 0)::BIGINT AS null_count,
       count(shown) AS distinct_count, first(shown ORDER BY number, shown) AS min_value,
       last(shown ORDER BY number, shown) AS max_value,
       first(shown ORDER BY copies DESC, number, shown) AS top_value,
       coalesce(max(copies), 0) AS top_count
FROM (
    SELECT column_name, copies, if(data_type = 'INTEGER', TRY_CAST(cell AS INTEGER), 0) AS number,
           CASE data_type
               WHEN 'TIMESTAMP' THEN strftime(TRY_CAST(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f')
               WHEN 'TIMESTAMP WITH TIME ZONE' THEN strftime(
                   make_timestamp(epoch_us(TRY_CAST(cell AS TIMESTAMPTZ))), '%Y-%m-%d %H:%M:%S.%f')
               ELSE cell END AS shown
    FROM information_schema.columns LEFT JOIN (
        SELECT column_name, cell, count(*) AS copies
        FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM <1>) ON COLUMNS(*)
              INTO NAME column_name VALUE cell)
        GROUP BY ALL
    ) USING (column_name)
    WHERE table_name = '<1>'
) GROUP BY column_name
