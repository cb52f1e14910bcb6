-- Listed keys that no lookup of a registry ever answered successfully.
WITH keys AS (
    SELECT DISTINCT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS cnpj
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
listed AS (SELECT * FROM keys WHERE cnpj <> ''),
per_key AS (
    SELECT cnpj, CAST(count(DISTINCT data) AS BIGINT) AS dates_listed, max(data) AS last_listed
    FROM listed GROUP BY cnpj
),
sources(source) AS (VALUES ('receita'), ('brasil_api'))
SELECT s.source, k.cnpj, k.dates_listed, k.last_listed
FROM per_key k CROSS JOIN sources s
WHERE NOT EXISTS (
    SELECT 1 FROM lookup_responses r
    WHERE r.source = s.source AND r.cnpj = k.cnpj AND (coalesce(status BETWEEN 200 AND 299, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
)
