-- Outcome of every 2024-01-15 key's lookups in both registries.
WITH keys AS (
    SELECT DISTINCT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS cnpj
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
listed AS (SELECT * FROM keys WHERE cnpj <> ''),
sources(source) AS (VALUES ('receita'), ('brasil_api')),
requests AS (
    SELECT s.source, l.cnpj FROM listed l CROSS JOIN sources s WHERE l.data = '2024-01-15'
),
day AS (
    SELECT *, (coalesce(status BETWEEN 200 AND 299, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS success FROM lookup_responses WHERE data = '2024-01-15'
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY source, cnpj ORDER BY requested_at DESC, response_id DESC) AS last_rank,
           row_number() OVER (PARTITION BY source, cnpj
                              ORDER BY success DESC, requested_at DESC, response_id DESC) AS ok_rank
    FROM day
),
state AS (
    SELECT source, cnpj,
           count(DISTINCT response_id) AS attempts,
           bool_or(success) AS succeeded,
           CASE WHEN bool_or(success) THEN any_value(status) FILTER (WHERE ok_rank = 1)
                ELSE any_value(status) FILTER (WHERE last_rank = 1) END AS status
    FROM ranked GROUP BY source, cnpj
)
SELECT q.source, q.cnpj,
       CAST(coalesce(s.attempts, 0) AS BIGINT) AS attempts,
       coalesce(s.succeeded, false) AS succeeded,
       CAST(s.status AS INTEGER) AS status
FROM requests q LEFT JOIN state s ON q.source = s.source AND q.cnpj = s.cnpj
