-- Lookups of 2024-01-15 that still lack a successful landed answer of that date.
WITH keys AS (
    SELECT DISTINCT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS cnpj
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
listed AS (SELECT * FROM keys WHERE cnpj <> ''),
sources(source) AS (VALUES ('receita'), ('brasil_api'))
SELECT s.source, l.cnpj
FROM listed l CROSS JOIN sources s
WHERE l.data = '2024-01-15'
  AND NOT EXISTS (
    SELECT 1 FROM lookup_responses r
    WHERE r.data = '2024-01-15' AND r.source = s.source AND r.cnpj = l.cnpj AND (coalesce(status BETWEEN 200 AND 299, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
  )
