SELECT close_month, partner_id, len(days) AS closes_in_month,
       coalesce(capital, 0)::BIGINT AS total_aum_closing_gbp,
       list_min(days) AS earliest_close_date, list_max(days) AS latest_close_date,
       coalesce(statuses['upcoming'], 0)::BIGINT AS upcoming_closes,
       coalesce(statuses['completed'], 0)::BIGINT AS completed_closes,
       coalesce(statuses['cancelled'], 0)::BIGINT AS cancelled_closes,
       list_aggregate(list_sort(list_distinct(funds)), 'string_agg', ' | ') AS funds_with_closes
FROM (
    SELECT date_trunc('month', scheduled_close_date)::TIMESTAMP AS close_month, partner_id,
           list(scheduled_close_date) AS days, sum(total_committed_aum) AS capital,
           histogram(close_status) AS statuses, list(fund_name) AS funds
    FROM stage_closes
    GROUP BY ALL
)
