WITH volumes AS (
    SELECT date_trunc('month', created_at)::TIMESTAMP AS ticket_month, tag, count(*) AS occurrences
    FROM ticket_tags
    GROUP BY ALL
)
SELECT this.*,
       this.occurrences / sum(this.occurrences) OVER (PARTITION BY this.ticket_month)
           AS month_share,
       if(this.ticket_month IS NULL, NULL, this.occurrences - coalesce(earlier.occurrences, 0))
           AS change_from_previous
FROM volumes this
LEFT JOIN volumes earlier
    ON earlier.tag = this.tag AND earlier.ticket_month + INTERVAL 1 MONTH = this.ticket_month
