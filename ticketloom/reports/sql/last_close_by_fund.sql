SELECT fund_id, max(scheduled_close_date) AS last_close_date, max(close_number) AS last_close_number
FROM fund_closes
GROUP BY ALL
