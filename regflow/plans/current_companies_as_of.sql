-- Latest state per company over the history and the dates built up to 2024-01-31.
-- with backfill steps
,
known AS (
    SELECT * FROM company_snapshots
    UNION ALL BY NAME
    SELECT * FROM built WHERE data_processamento <= '2024-01-31'
),
states AS (
    SELECT cnpj, data_processamento,
           max(pais) AS pais, max(nome) AS nome, max(telefone) AS telefone,
           max(data_inicio_atividade) AS data_inicio_atividade, max(cnae_fiscal_descricao) AS cnae_fiscal_descricao,
           max(capital_social) AS capital_social, max(atividades_secundarias) AS atividades_secundarias,
           CAST(count(DISTINCT atividade_principal) AS BIGINT) AS primary_activities
    FROM known WHERE cnpj IS NOT NULL GROUP BY cnpj, data_processamento
)
SELECT cnpj, data_processamento, pais, nome, telefone, data_inicio_atividade, cnae_fiscal_descricao, capital_social, atividades_secundarias, primary_activities
FROM states
QUALIFY row_number() OVER (PARTITION BY cnpj ORDER BY data_processamento DESC) = 1
