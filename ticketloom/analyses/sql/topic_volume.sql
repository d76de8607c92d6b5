SELECT tag, count(*) AS occurrences, count(DISTINCT ticket_id) AS tickets,
       count(DISTINCT investor_id) AS investors, count(*) / sum(count(*)) OVER () AS share
FROM ticket_tags
GROUP BY tag
