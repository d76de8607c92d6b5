SELECT ticket_id, trim(unnest(tags.split(','))) AS tag FROM tickets
