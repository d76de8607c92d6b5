SELECT ['partner_priority', 'partner', 'priority', 'all'][grouping(partner_id, priority) + 1]
           AS grain,
       partner_id, priority, count(*) AS tickets,
       quantile_cont(resolution_hours, 0.5::DOUBLE) AS median_hours,
       quantile_cont(resolution_hours, 0.9::DOUBLE) AS p90_hours,
       quantile_cont(resolution_hours, 0.99::DOUBLE) AS p99_hours
FROM resolve_one_per_ticket
WHERE resolution_hours IS NOT NULL
GROUP BY CUBE (partner_id, priority)
HAVING count(*) > 0
