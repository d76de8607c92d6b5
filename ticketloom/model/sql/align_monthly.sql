-- Stacks the cells of both sides, and folds together those with the same known month and partner.
SELECT ticket_month, partner_id,
       coalesce(max(COLUMNS('tickets')), 0),
       max(avg_resolution_hours) AS avg_resolution_hours,
       coalesce(max(COLUMNS('closes_in_month|_gbp$')), 0),
       max(COLUMNS('_close_date$')),
       coalesce(max(COLUMNS('^[a-z]+_closes$')), 0),
       max(funds_with_closes) AS funds_with_closes
FROM (
    SELECT 'load' AS side, * FROM monthly_ticket_load
    UNION ALL BY NAME
    SELECT 'activity' AS side, close_month AS ticket_month, * FROM monthly_close_activity
)
GROUP BY ticket_month, partner_id, if(ticket_month IS NULL OR partner_id IS NULL, side, 'both')
