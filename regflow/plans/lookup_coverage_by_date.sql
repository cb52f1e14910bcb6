-- Per worklist date with keys: keys answered by each registry, by both and by neither.
WITH keys AS (
    SELECT DISTINCT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS cnpj
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
listed AS (SELECT * FROM keys WHERE cnpj <> ''),
ok AS (
    SELECT DISTINCT data, source, cnpj FROM lookup_responses
    WHERE coalesce(status BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
flags AS (
    SELECT l.data, l.cnpj,
           EXISTS (SELECT 1 FROM ok WHERE ok.data = l.data AND ok.cnpj = l.cnpj AND ok.source = 'receita') AS r,
           EXISTS (SELECT 1 FROM ok WHERE ok.data = l.data AND ok.cnpj = l.cnpj AND ok.source = 'brasil_api') AS b
    FROM listed l
)
SELECT data,
       CAST(count(*) AS BIGINT) AS keys,
       CAST(count(*) FILTER (WHERE r) AS BIGINT) AS receita_answered,
       CAST(count(*) FILTER (WHERE b) AS BIGINT) AS brasil_api_answered,
       CAST(count(*) FILTER (WHERE r AND b) AS BIGINT) AS both_answered,
       CAST(count(*) FILTER (WHERE NOT r AND NOT b) AS BIGINT) AS none_answered
FROM flags
GROUP BY data
