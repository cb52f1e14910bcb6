-- Versions of every company: each starts on a date whose state differs from that of the date before.
-- with backfill steps
,
states AS (
    SELECT cnpj, data_processamento AS day,
           max(pais) AS pais, max(nome) AS nome, max(telefone) AS telefone,
           max(data_inicio_atividade) AS data_inicio_atividade, max(cnae_fiscal_descricao) AS cnae_fiscal_descricao,
           max(capital_social) AS capital_social, max(atividades_secundarias) AS atividades_secundarias,
           CAST(count(DISTINCT atividade_principal) AS BIGINT) AS primary_activities
    FROM all_rows WHERE cnpj IS NOT NULL GROUP BY cnpj, data_processamento
),
packed AS (
    SELECT *, row(pais, nome, telefone, data_inicio_atividade, cnae_fiscal_descricao, capital_social, atividades_secundarias, primary_activities) AS state,
           row_number() OVER (PARTITION BY cnpj ORDER BY day) AS n
    FROM states
),
starts AS (
    SELECT a.*, lead(a.day) OVER (PARTITION BY a.cnpj ORDER BY a.n) AS valid_to
    FROM packed a LEFT JOIN packed b ON b.cnpj = a.cnpj AND b.n = a.n - 1
    WHERE b.n IS NULL OR a.state IS DISTINCT FROM b.state
)
SELECT cnpj, day AS valid_from, valid_to,
       (SELECT count(*) FROM states x WHERE x.cnpj = s.cnpj AND x.day >= s.day AND (s.valid_to IS NULL OR x.day < s.valid_to)) AS dates,
       pais, nome, telefone, data_inicio_atividade, cnae_fiscal_descricao, capital_social, atividades_secundarias, primary_activities
FROM starts s
