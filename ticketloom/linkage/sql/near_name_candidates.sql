-- Tries every edit at every position. DuckDB's own distances count bytes, not characters, so they
-- only rule out the pairs that are far apart.
SELECT ticket_id, investor_id, a AS requester_name_norm, b AS full_name_norm,
       count(*) OVER (PARTITION BY ticket_id) AS candidates
FROM (
    SELECT ticket_id, requester_name.lower() AS a
    FROM resolve_one_per_ticket
    WHERE requester_type = 'unresolved' AND a != ''
)
JOIN (SELECT investor_id, full_name_norm AS b FROM stage_investors WHERE b != '')
    ON a != b AND abs(length(a) - length(b)) <= 1
WHERE CASE WHEN levenshtein(a, b) <= 8 THEN list_bool_or([
    left(a, i) = left(b, i) AND (
        a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:]
        OR (a[i + 1] = b[i + 2] AND a[i + 2] = b[i + 1] AND a[i + 3:] = b[i + 3:])
    ) FOR i IN range(length(a) + 1)
]) END
