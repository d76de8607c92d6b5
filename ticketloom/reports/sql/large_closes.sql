SELECT close_id, total_committed_aum, avg(total_committed_aum) OVER () AS mean_gbp
FROM fund_closes
QUALIFY total_committed_aum > mean_gbp
