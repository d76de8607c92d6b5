-- Works out everybody that each account can reach.
WITH RECURSIVE identifiers AS (
    SELECT investor_id, unnest([
        if(email != '', ['email', email], NULL),
        if(user_id != '', ['login', user_id], NULL),
        if(full_name_norm != '' AND entity_id != '', ['name', full_name_norm, entity_id], NULL)
    ]) AS identifier
    FROM stage_investors
),
links AS (
    SELECT a.investor_id AS here, b.investor_id AS there
    FROM identifiers a JOIN identifiers b USING (identifier)
    WHERE here != there
),
reach AS (
    SELECT here, there FROM links
    UNION
    SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there
)
SELECT here AS investor_id, min(there) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY here
