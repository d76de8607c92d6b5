WITH counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS volume FROM ticket_topics)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS tickets_both,
       a.volume AS tickets_a, b.volume AS tickets_b,
       count(*) * (SELECT count(DISTINCT ticket_id) FROM ticket_topics) / (a.volume * b.volume)
           AS lift
FROM counted a
JOIN counted b ON a.ticket_id = b.ticket_id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.volume, b.volume
