-- Each ticket once for each of its distinct, non-empty tags.
SELECT DISTINCT *
FROM (SELECT ticket_id, created_at, priority, trim(unnest(tags.split(','))) AS tag FROM tickets)
WHERE tag != ''
