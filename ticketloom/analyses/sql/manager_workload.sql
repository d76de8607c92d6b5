SELECT *, (own_tickets + book_tickets) / nullif(book_size, 0) AS tickets_per_investor
FROM (
    SELECT rm_id, rm_name, partner_id,
           (SELECT count(*) FROM investors WHERE relationship_manager_id = m.rm_id) AS book_size,
           (SELECT count(*) FROM resolve_one_per_ticket WHERE rm_id = m.rm_id) AS own_tickets,
           (SELECT count(*) FROM resolve_one_per_ticket
            WHERE rm_id = m.rm_id AND resolved_at IS NULL) AS own_still_open,
           (SELECT count(*) FROM resolve_one_per_ticket
            WHERE relationship_manager_id = m.rm_id) AS book_tickets
    FROM stage_managers m
)
