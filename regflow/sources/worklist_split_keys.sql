-- Raw tokens of the 2024-01-15 lists: Unicode white space stripped from the whole list, split at commas.
WITH lists AS (
    SELECT data, lista_cnpjs, string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',') AS parts
    FROM worklist WHERE data = '2024-01-15' AND lista_cnpjs IS NOT NULL
)
SELECT data, lista_cnpjs, CAST(i - 1 AS INTEGER) AS position, parts[i] AS token
FROM lists, range(1, len(parts) + 1) t(i)
