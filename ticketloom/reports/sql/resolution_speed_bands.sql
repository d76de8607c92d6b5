SELECT priority,
       CASE WHEN resolution_hours IS NULL THEN 'not timed'
            WHEN resolution_hours > 168 THEN 'slower'
            WHEN resolution_hours > 24 THEN 'within a week'
            WHEN resolution_hours >= 0 THEN 'within a day'
            ELSE 'backdated' END AS band,
       count(*) AS tickets
FROM ticket_resolution_hours
GROUP BY ALL
