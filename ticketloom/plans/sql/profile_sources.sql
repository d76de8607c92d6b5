WITH cells AS (
    SELECT 'tickets' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'investors', * FROM (SELECT COLUMNS(*)::VARCHAR FROM investors)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'entities', * FROM (SELECT COLUMNS(*)::VARCHAR FROM entities)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'managers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM managers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'partners', * FROM (SELECT COLUMNS(*)::VARCHAR FROM partners)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fund_closes', * FROM (SELECT COLUMNS(*)::VARCHAR FROM fund_closes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_values,
       if(data_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS total_chars
FROM information_schema.columns
LEFT JOIN cells USING (table_name, column_name)
WHERE table_name IN ('tickets', 'investors', 'entities', 'managers', 'partners', 'fund_closes')
GROUP BY table_name, column_name, data_type
