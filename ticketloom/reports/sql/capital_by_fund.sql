SELECT fund_id, sum(total_committed_aum)::BIGINT AS committed_gbp FROM fund_closes GROUP BY ALL
