-- DuckDB's distance counts bytes, so each character is first mapped to a one-byte stand-in.
WITH compared AS (
    SELECT *, list_distinct(split(word || keyword, '')) AS alphabet,
           levenshtein(
               array_to_string([chr(list_position(alphabet, c)) FOR c IN split(word, '')], ''),
               array_to_string([chr(list_position(alphabet, c)) FOR c IN split(keyword, '')], '')
           )::INT AS distance
    FROM (
        SELECT partner_label, unnest(split(partner_label, ' ')) AS word
        FROM normalise_partner_labels
        WHERE is_unrecognised_label
    )
    JOIN label_rules ON word != ''
)
SELECT partner_label, tickets, keyword, canonical_partner_name, distance
FROM (SELECT partner_label, count(*) AS tickets FROM stage_tickets GROUP BY partner_label)
SEMI JOIN (SELECT * FROM normalise_partner_labels WHERE is_unrecognised_label) USING (partner_label)
LEFT JOIN (SELECT * FROM compared WHERE distance <= 2) USING (partner_label)
QUALIFY row_number() OVER (PARTITION BY partner_label ORDER BY distance, rule_id) = 1
