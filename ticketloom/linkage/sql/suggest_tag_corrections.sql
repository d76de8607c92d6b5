-- Compares every stray tag with every established one, trying every edit at every position.
WITH volumes AS (
    SELECT tag, count(*) AS occurrences, count(*) / sum(count(*)) OVER () >= 0.01 AS is_established
    FROM tags_of_all_tickets
    WHERE tag != ''
    GROUP BY tag
)
SELECT tag, occurrences, suggestion
FROM (SELECT *, lower(tag) AS a FROM volumes WHERE NOT is_established)
LEFT JOIN (
    SELECT tag AS suggestion, occurrences AS volume, lower(tag) AS b
    FROM volumes WHERE is_established
) ON list_bool_or([
    left(a, i) = left(b, i) AND (
        a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:]
        OR (a[i + 1] = b[i + 2] AND a[i + 2] = b[i + 1] AND a[i + 3:] = b[i + 3:])
    ) FOR i IN range(length(a) + 1)
])
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY a != b, volume DESC, suggestion) = 1
