WITH days AS (
    SELECT partner_id, created_at::DATE AS spike_date, count(*) AS tickets
    FROM resolve_one_per_ticket
    WHERE partner_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT this.*,
           coalesce(sum(other.tickets) FILTER (
               this.spike_date - other.spike_date IN (7, 14, 21, 28, 35, 42, 49, 56)
           ), 0) / 8 AS usual_tickets
    FROM days this
    JOIN days other USING (partner_id)
    GROUP BY this.partner_id, this.spike_date, this.tickets
    HAVING this.spike_date - min(other.spike_date) >= 56
)
SELECT judged.*, count(close_id) AS nearby_closes,
       count(*) FILTER (close_status = 'cancelled') AS nearby_cancelled
FROM judged
LEFT JOIN fund_closes
    ON fund_closes.partner_id = judged.partner_id AND abs(scheduled_close_date - spike_date) <= 7
WHERE tickets >= 3 AND tickets > 2 * usual_tickets
GROUP BY ALL
