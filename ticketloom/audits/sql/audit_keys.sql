WITH cells (table_name, column_name, value) AS (
    SELECT 'tickets', 'ticket_id', ticket_id::VARCHAR FROM tickets
    UNION ALL
    SELECT 'investors', unnest(['investor_id', 'entity_id', 'relationship_manager_id', 'email']),
           unnest([investor_id, entity_id, relationship_manager_id, email])
    FROM stage_investors
    UNION ALL
    SELECT 'entities', unnest(['entity_id', 'partner_id']), unnest([entity_id, partner_id])
    FROM entities
    UNION ALL
    SELECT 'managers', unnest(['rm_id', 'partner_id', 'email']), unnest([rm_id, partner_id, email])
    FROM stage_managers
    UNION ALL
    SELECT 'partners', unnest(['partner_id', 'partner_name']), unnest([partner_id, partner_name])
    FROM stage_partners
    UNION ALL
    SELECT 'fund_closes', unnest(['close_id', 'partner_id']), unnest([close_id, partner_id])
    FROM fund_closes
),
checked (table_name, column_name, kinds, target) AS (
    VALUES ('tickets', 'ticket_id', ['missing', 'repeated'], NULL),
           ('investors', 'investor_id', ['missing', 'repeated'], NULL),
           ('investors', 'entity_id', ['missing', 'orphan'], 'entities.entity_id'),
           ('investors', 'relationship_manager_id', ['missing', 'orphan'], 'managers.rm_id'),
           ('investors', 'email', ['repeated'], NULL),
           ('entities', 'entity_id', ['missing', 'repeated'], NULL),
           ('entities', 'partner_id', ['missing', 'orphan'], 'partners.partner_id'),
           ('managers', 'rm_id', ['missing', 'repeated'], NULL),
           ('managers', 'partner_id', ['missing', 'orphan'], 'partners.partner_id'),
           ('managers', 'email', ['repeated'], NULL),
           ('partners', 'partner_id', ['missing', 'repeated'], NULL),
           ('partners', 'partner_name', ['repeated'], NULL),
           ('fund_closes', 'close_id', ['missing', 'repeated'], NULL),
           ('fund_closes', 'partner_id', ['missing', 'orphan'], 'partners.partner_id')
),
judged AS (
    SELECT table_name, column_name, check_kind, value, holders,
           CASE check_kind
               WHEN 'missing' THEN value IS NULL
               WHEN 'repeated' THEN value IS NOT NULL AND holders > 1
               ELSE value IS NOT NULL AND NOT EXISTS (
                   SELECT 1 FROM cells other
                   WHERE other.table_name || '.' || other.column_name = target
                     AND other.value = cell.value)
           END AS is_bad
    FROM (SELECT *, unnest(kinds) AS check_kind FROM checked)
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY table_name, column_name, value) AS holders FROM cells
    ) cell USING (table_name, column_name)
)
SELECT table_name, column_name, check_kind, count(holders) FILTER (is_bad) AS bad_rows,
       count(DISTINCT value) FILTER (is_bad) AS bad_values, count(holders) AS table_rows
FROM judged
GROUP BY ALL
