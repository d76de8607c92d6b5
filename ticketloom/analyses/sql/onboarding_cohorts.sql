WITH members AS (
    SELECT investor_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM investors
    WHERE created_at IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INT AS months_since,
       cohort_size, count(*) AS tickets, count(DISTINCT investor_id) AS active_investors,
       count(*) / cohort_size AS tickets_per_investor
FROM resolve_one_per_ticket
JOIN members USING (investor_id)
WHERE created_at IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
