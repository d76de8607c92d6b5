SELECT month_start, partner_id, registrations, closes_in_month
FROM registrations_by_month
FULL JOIN (SELECT *, close_month AS month_start FROM monthly_close_activity)
    USING (month_start, partner_id)
