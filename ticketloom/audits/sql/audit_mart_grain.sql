SELECT model, coalesce(sum(size), 0)::BIGINT AS row_count, count(size) AS grain_keys,
       count(nullif(size, 1)) AS repeated_keys, row_count - grain_keys AS surplus_rows,
       coalesce(max(size), 0) AS max_rows_per_key
FROM (VALUES ('resolve_requesters'), ('investor_support_summary'), ('ticket_volume_vs_closes'),
             ('ticket_tags')) models (model)
LEFT JOIN (
    SELECT 'resolve_requesters' AS model, count(*) AS size
    FROM resolve_requesters GROUP BY ticket_id
    UNION ALL
    SELECT 'investor_support_summary', count(*) FROM investor_support_summary GROUP BY investor_id
    UNION ALL
    SELECT 'ticket_volume_vs_closes', count(*)
    FROM ticket_volume_vs_closes GROUP BY ticket_month, partner_id
    UNION ALL
    SELECT 'ticket_tags', count(*) FROM ticket_tags GROUP BY ticket_id, tag
) USING (model)
GROUP BY model
