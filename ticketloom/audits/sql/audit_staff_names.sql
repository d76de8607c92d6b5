SELECT count(*) AS staff_tickets,
       count(*) FILTER (regexp_matches(requester_name_norm, '^(mr|mrs|dr)\.? ')) AS titled,
       count(*) FILTER (holders > 0) AS name_matches,
       count(*) FILTER (holders = 1) AS unique_name_matches,
       titled / nullif(count(*), 0) AS titled_share,
       name_matches / nullif(count(*), 0) AS match_rate
FROM (
    SELECT requester_name_norm,
           (SELECT count(*) FROM stage_investors WHERE full_name_norm = requester_name_norm)
               AS holders
    FROM staff_tickets
)
