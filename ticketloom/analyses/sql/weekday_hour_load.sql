SELECT iso_weekday::INT AS iso_weekday, hour_of_day::INT AS hour_of_day,
       count(*) FILTER (opens) AS opened,
       count(*) FILTER (opens AND priority IN ('urgent', 'high')) AS high_or_urgent,
       count(*) FILTER (NOT opens) AS resolved,
       opened / nullif(sum(opened) OVER (), 0) AS opened_share
FROM (SELECT range AS iso_weekday, unnest(range(24)) AS hour_of_day FROM range(1, 8)) slot
LEFT JOIN (
    SELECT created_at AS moment, true AS opens, priority FROM tickets
    UNION ALL
    SELECT resolved_at, false, priority FROM tickets
) ON isodow(moment) = iso_weekday AND hour(moment) = hour_of_day
GROUP BY slot.iso_weekday, slot.hour_of_day
