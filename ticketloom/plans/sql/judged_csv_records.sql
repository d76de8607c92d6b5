-- Each record with its unquoted fields f, and its reason for rejection if there is one.
WITH parsed AS (
    SELECT *, source_table = 'tickets' AS is_ticket,
           [nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '')
            FOR piece IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM csv_records
)
SELECT *, CASE
    WHEN source_table NOT IN ('tickets', 'fund_closes') THEN 'unknown_source'
    WHEN csv_text IS NULL
        OR NOT regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
        OR len(f) != if(is_ticket, 10, 8) THEN 'malformed'
    WHEN f[1] = if(is_ticket, 'ticket_id', 'close_id') THEN 'header'
    WHEN f[1] IS NULL THEN 'missing_key'
    WHEN list_bool_or([
        NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS BIGINT) IS NULL
        FOR n IN if(is_ticket, [f[1]], [f[5], f[8]]) IF n IS NOT NULL
    ]) OR (NOT is_ticket AND f[5] IS NOT NULL AND try_cast(f[5] AS INT) IS NULL) THEN 'bad_number'
    WHEN list_bool_or([
        NOT regexp_full_match(t, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
        OR try_cast(t[:10] AS DATE) IS NULL OR t[:4] = '0000' OR (NOT is_ticket AND length(t) > 10)
        FOR t IN if(is_ticket, [f[7], f[8]], [f[6]]) IF t IS NOT NULL
    ]) THEN 'bad_time'
END AS reason
FROM parsed
