-- The distinct cleaned keys of 2024-01-15.
WITH tokens AS (
    SELECT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS key
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
)
SELECT DISTINCT key AS cnpj FROM tokens WHERE data = '2024-01-15' AND key <> ''
