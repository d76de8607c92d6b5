SELECT (length(tags) - length(replace(tags, ',', '')) + 1)::INT AS tags, count(*) AS tickets
FROM tickets
GROUP BY 1
