SELECT partner_id, priority, count(*) AS backlog,
       count(*) FILTER (created_at >= '2025-12-25') AS up_to_7_days,
       count(*) FILTER (created_at >= '2025-12-02') - up_to_7_days AS from_8_to_30_days,
       count(*) FILTER (created_at < '2025-12-02') AS over_30_days,
       (DATE '2026-01-01' - min(created_at)::DATE)::INT AS oldest_days
FROM resolve_one_per_ticket
WHERE created_at < '2026-01-01' AND (resolved_at IS NULL OR resolved_at >= '2026-01-01')
GROUP BY partner_id, priority
