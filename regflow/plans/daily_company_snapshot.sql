-- The 2024-01-15 partition written by the daily job.
WITH listed AS (
    SELECT DISTINCT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS cnpj
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
keys AS (SELECT * FROM listed WHERE cnpj <> ''),
attempts AS (
    SELECT l.* FROM lookup_responses l
    WHERE l.source IN ('receita', 'brasil_api') 
      AND l.data = '2024-01-15'
      AND EXISTS (SELECT 1 FROM keys k WHERE k.data = l.data AND k.cnpj = l.cnpj)
),
success AS (
    SELECT * FROM attempts
    WHERE coalesce(status BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
chosen AS (
    SELECT data, source, cnpj AS requested, response_id, body
    FROM (SELECT *, row_number() OVER (PARTITION BY data, source, cnpj
                                       ORDER BY requested_at DESC, response_id DESC) AS rn
          FROM success)
    WHERE rn = 1
),
-- with record steps
SELECT cnpj, pais, atividade_principal, atividades_secundarias,
       coalesce(telefone, ddd_telefone_1, ddd_telefone_2) AS telefone,
       coalesce(nome, razao_social) AS nome,
       data_inicio_atividade, cnae_fiscal_descricao, capital_social, data AS data_processamento
FROM merged
