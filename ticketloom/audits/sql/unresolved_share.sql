SELECT count(*) AS tickets, count(*) - count(resolved_at) AS unresolved,
       avg((resolved_at IS NULL)::INT) AS unresolved_share
FROM tickets
