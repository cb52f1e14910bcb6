-- Days of 2024-01-01..2024-03-31 without any key, with the reason.
WITH tokens AS (
    SELECT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS key
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
days AS (
    SELECT strftime(d, '%Y-%m-%d') AS data
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) g(d)
)
SELECT days.data,
       CASE WHEN NOT EXISTS (SELECT 1 FROM worklist w WHERE w.data = days.data) THEN 'no_item'
            ELSE 'no_keys' END AS reason
FROM days
WHERE NOT EXISTS (SELECT 1 FROM tokens t WHERE t.data = days.data AND t.key <> '')
