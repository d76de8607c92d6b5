-- Within a run, a version's place among all versions and among those of its state differ equally.
WITH versions AS (
    SELECT DISTINCT ticket_id, updated_at, update_id, if(is_deleted, 'deleted', status) AS state
    FROM ticket_updates
),
runs AS (
    SELECT ticket_id, state, min(place) AS first_place, min(updated_at) AS valid_from,
           count(*) AS size
    FROM (
        SELECT *,
               row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at, update_id) AS place,
               row_number() OVER (PARTITION BY ticket_id, state ORDER BY updated_at, update_id)
                   AS place_in_state
        FROM versions
    )
    GROUP BY ticket_id, state, place - place_in_state
)
SELECT ticket_id, row_number() OVER history AS spell_number, state, valid_from,
       lead(valid_from) OVER history AS valid_to, size AS versions,
       (state IN ('open', 'pending') AND lag(state) OVER history IN ('resolved', 'closed')) IS TRUE
           AS is_reopening
FROM runs
WINDOW history AS (PARTITION BY ticket_id ORDER BY first_place)
