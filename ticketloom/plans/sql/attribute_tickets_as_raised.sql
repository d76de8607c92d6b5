-- Every version holds from its own time until the next one's. Tickets meet those of their moment.
WITH raised AS (
    SELECT ticket_id, created_at, coalesce(created_at, TIMESTAMP '9000-01-01') AS moment,
           requester_email.trim().lower() AS sender, requester_name.trim().lower() AS signature,
           (SELECT min(partner_id) FROM stage_partners WHERE partner_name = (
               SELECT arg_min(canonical_partner_name, rule_id) FROM label_rules
               WHERE contains(partner_label.trim().lower(), keyword)
           )) AS label_partner_id
    FROM upsert_ticket_updates
),
versions AS (
    SELECT * REPLACE (email.trim().lower() AS email, full_name.trim().lower() AS full_name),
           coalesce(updated_at, '-infinity') AS since,
           coalesce(lead(updated_at) OVER (
               PARTITION BY kind, coalesce(investor_id, rm_id, entity_id)
               ORDER BY updated_at NULLS FIRST, update_id
           ), 'infinity') AS until
    FROM (
        SELECT 'investor' AS kind, * FROM investors
        UNION BY NAME SELECT 'investor' AS kind, * FROM investor_updates
        UNION BY NAME SELECT 'entity' AS kind, * FROM entities
        UNION BY NAME SELECT 'entity' AS kind, * FROM entity_updates
        UNION BY NAME SELECT 'rm' AS kind, * FROM managers
        UNION BY NAME SELECT 'rm' AS kind, * FROM manager_updates
    )
    QUALIFY is_deleted IS NOT TRUE
),
by_email AS (FROM raised JOIN versions ON email = sender AND since <= moment AND moment < until),
by_name AS (
    SELECT *, count(*) OVER (PARTITION BY ticket_id) > 1 AS shared
    FROM (FROM raised ANTI JOIN by_email USING (ticket_id) WHERE sender IS NOT NULL)
    JOIN versions ON full_name = signature AND since <= moment AND moment < until
),
matches AS (
    SELECT ticket_id, if(kind = 'investor', 1, 2) AS rank, investor_id, rm_id, entity_id,
           partner_id, relationship_manager_id
    FROM by_email
    UNION ALL BY NAME
    SELECT ticket_id, 3 AS rank, label_partner_id AS partner_id
    FROM raised WHERE regexp_matches(sender, '@staff\.(example|test)$')
    UNION ALL BY NAME
    SELECT ticket_id, 4 AS rank, investor_id, entity_id, relationship_manager_id
    FROM by_name WHERE NOT shared
    UNION ALL BY NAME
    SELECT ticket_id, 4 AS rank, label_partner_id AS partner_id, shared FROM by_name WHERE shared
    UNION ALL BY NAME
    SELECT ticket_id, 5 AS rank FROM raised
)
SELECT ticket_id, raised.created_at,
       ['investor', 'rm', 'internal_staff', 'personal_email_investor_match', 'unresolved'][rank]
           AS requester_type,
       matches.investor_id, matches.rm_id, matches.entity_id,
       coalesce(entity.partner_id, matches.partner_id) AS partner_id,
       matches.relationship_manager_id, matches.investor_id IS NOT NULL AS investor_resolved,
       shared IS TRUE AS is_ambiguous_match, entity.kyc_status
FROM matches
JOIN raised USING (ticket_id)
LEFT JOIN (FROM versions WHERE kind = 'entity') entity
    ON entity.entity_id = matches.entity_id AND since <= moment AND moment < until
WHERE rank > 1 OR entity.entity_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY ticket_id ORDER BY rank, matches.investor_id, matches.rm_id
)
