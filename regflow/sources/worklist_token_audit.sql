-- Worklist quality per date.
WITH tokens AS (
    SELECT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS key
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
items AS (
    SELECT data, CAST(count(*) AS BIGINT) AS items,
           CAST(count(*) FILTER (WHERE lista_cnpjs IS NULL) AS BIGINT) AS null_lists
    FROM worklist GROUP BY data
),
per_date AS (
    SELECT data, count(*) AS tokens,
           count(*) FILTER (WHERE key = '') AS blank_tokens,
           count(DISTINCT key) FILTER (WHERE key <> '') AS keys,
           count(DISTINCT key) FILTER (WHERE key <> '' AND NOT regexp_full_match(key, '[0-9]{14}')) AS malformed_keys
    FROM tokens GROUP BY data
)
SELECT i.data, i.items, i.null_lists,
       CAST(coalesce(p.tokens, 0) AS BIGINT) AS tokens,
       CAST(coalesce(p.blank_tokens, 0) AS BIGINT) AS blank_tokens,
       CAST(coalesce(p.keys, 0) AS BIGINT) AS keys,
       CAST(coalesce(p.tokens - p.blank_tokens - p.keys, 0) AS BIGINT) AS repeated_tokens,
       CAST(coalesce(p.malformed_keys, 0) AS BIGINT) AS malformed_keys
FROM items i LEFT JOIN per_date p ON i.data = p.data
