SELECT * FROM (
    VALUES ('stg_tickets', 'staging', (SELECT count(*) FROM tickets), 11),
           ('stg_investors', 'staging', (SELECT count(*) FROM investors), 9),
           ('stg_entities', 'staging', (SELECT count(*) FROM entities), 5),
           ('stg_managers', 'staging', (SELECT count(*) FROM managers), 4),
           ('stg_partners', 'staging', (SELECT count(*) FROM partners), 3),
           ('stg_closes', 'staging', (SELECT count(*) FROM fund_closes), 8),
           ('int_partner_label_normalised', 'intermediate',
            (SELECT count(*) FROM normalise_partner_labels), 4),
           ('int_ticket_requester_resolved', 'intermediate',
            (SELECT count(*) FROM resolve_requesters), 20),
           ('mart_investor_support_summary', 'mart',
            (SELECT count(*) FROM investor_support_summary), 28),
           ('mart_ticket_volume_vs_closes', 'mart',
            (SELECT count(*) FROM ticket_volume_vs_closes), 20),
           ('mart_ticket_tags_exploded', 'mart', (SELECT count(*) FROM ticket_tags), 17)
) sizes (table_name, layer, row_count, column_count)
