WITH dated AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, ticket_id FROM tickets
    UNION ALL BY NAME
    SELECT date_trunc('month', scheduled_close_date)::DATE AS month_start, * FROM fund_closes
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM dated
)
SELECT month_start, count(ticket_id) AS tickets, count(close_id) AS closes,
       count(*) FILTER (close_status = 'upcoming') AS upcoming_closes,
       count(DISTINCT partner_id) AS partners_closing,
       coalesce(sum(total_committed_aum), 0)::BIGINT AS closing_capital_gbp,
       count(ticket_id) / avg(nullif(count(ticket_id), 0)) OVER () AS volume_ratio,
       count(ticket_id) - lag(count(ticket_id)) OVER (ORDER BY month_start) AS ticket_change
FROM calendar
LEFT JOIN dated USING (month_start)
GROUP BY month_start
