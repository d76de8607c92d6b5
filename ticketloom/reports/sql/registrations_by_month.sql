SELECT date_trunc('month', created_at)::TIMESTAMP AS month_start, partner_id,
       count(*) AS registrations
FROM investors
LEFT JOIN entities USING (entity_id)
GROUP BY ALL
