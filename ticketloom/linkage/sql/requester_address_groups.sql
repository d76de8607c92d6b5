-- Works out every address that each address can reach.
WITH RECURSIVE uses AS (
    SELECT requester_email AS address, investor_id, count(*) AS sent
    FROM resolve_one_per_ticket
    WHERE investor_resolved AND requester_email != ''
    GROUP BY ALL
),
links AS (SELECT a.address AS here, b.address AS there FROM uses a JOIN uses b USING (investor_id)),
reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT here AS requester_email, min(there) AS group_email, count(DISTINCT there) AS group_addresses,
       count(DISTINCT investor_id) AS group_investors,
       (sum(sent) FILTER (there = here))::BIGINT AS tickets, sum(sent)::BIGINT AS group_tickets
FROM reach
JOIN uses ON address = there
GROUP BY here
