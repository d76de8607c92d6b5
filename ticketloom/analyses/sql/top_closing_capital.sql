SELECT (row_number() OVER (ORDER BY total_aum_closing_gbp DESC, close_month, partner_id))::INT
           AS capital_rank,
       close_month, partner_id, partner_name, closes_in_month, total_aum_closing_gbp,
       (sum(total_aum_closing_gbp) OVER (PARTITION BY partner_id))::BIGINT AS partner_total_gbp
FROM monthly_close_activity
LEFT JOIN stage_partners USING (partner_id)
ORDER BY capital_rank
LIMIT 20
