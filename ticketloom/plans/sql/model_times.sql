-- Each column also gets one row that is not counted, so that an empty table is listed too.
WITH columns (table_name, column_name, times) AS (
    VALUES ('stg_tickets', 'created_at', (SELECT list(created_at) FROM tickets)),
           ('stg_tickets', 'resolved_at', (SELECT list(resolved_at) FROM tickets)),
           ('stg_investors', 'created_at', (SELECT list(created_at) FROM investors)),
           ('stg_closes', 'scheduled_close_date',
            (SELECT list(scheduled_close_date::TIMESTAMP) FROM fund_closes)),
           ('int_ticket_requester_resolved', 'created_at',
            (SELECT list(created_at) FROM resolve_requesters)),
           ('int_ticket_requester_resolved', 'resolved_at',
            (SELECT list(resolved_at) FROM resolve_requesters)),
           ('mart_investor_support_summary', 'investor_registered_at',
            (SELECT list(investor_registered_at) FROM investor_support_summary)),
           ('mart_investor_support_summary', 'first_ticket_at',
            (SELECT list(first_ticket_at) FROM investor_support_summary)),
           ('mart_investor_support_summary', 'last_ticket_at',
            (SELECT list(last_ticket_at) FROM investor_support_summary)),
           ('mart_ticket_volume_vs_closes', 'ticket_month',
            (SELECT list(ticket_month) FROM ticket_volume_vs_closes)),
           ('mart_ticket_volume_vs_closes', 'earliest_close_date',
            (SELECT list(earliest_close_date::TIMESTAMP) FROM ticket_volume_vs_closes)),
           ('mart_ticket_volume_vs_closes', 'latest_close_date',
            (SELECT list(latest_close_date::TIMESTAMP) FROM ticket_volume_vs_closes)),
           ('mart_ticket_tags_exploded', 'created_at', (SELECT list(created_at) FROM ticket_tags))
)
SELECT table_name, column_name, count(*) - 1 AS row_count,
       count(*) - 1 - count(time) AS null_count, count(DISTINCT time) AS distinct_values,
       min(time) AS earliest, max(time) AS latest
FROM (SELECT table_name, column_name, unnest(list_append(times, NULL)) AS time FROM columns)
GROUP BY table_name, column_name
