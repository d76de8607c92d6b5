-- Looks at every ticket of the partner again for every day.
WITH stays AS (
    SELECT partner_id, created_at::DATE AS enters,
           if(resolved_at < created_at, created_at, resolved_at)::DATE AS leaves
    FROM resolve_one_per_ticket
    WHERE created_at IS NOT NULL
),
days AS (
    SELECT partner_id,
           unnest(generate_series(min(enters), max(coalesce(leaves, enters)), INTERVAL 1 DAY))::DATE
               AS backlog_date
    FROM stays
    GROUP BY partner_id
)
SELECT days.*,
       count(*) FILTER (enters = backlog_date) AS opened,
       count(*) FILTER (leaves = backlog_date) AS resolved,
       count(*) FILTER (enters <= backlog_date AND coalesce(leaves > backlog_date, true)) AS backlog
FROM days
JOIN stays ON stays.partner_id IS NOT DISTINCT FROM days.partner_id
GROUP BY ALL
