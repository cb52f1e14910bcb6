-- Stored rows of dates not rewritten, plus every newly built snapshot row.
-- with registry_records
,
new_rows AS (
SELECT cnpj, pais, atividade_principal, atividades_secundarias,
       coalesce(telefone, ddd_telefone_1, ddd_telefone_2) AS telefone,
       coalesce(nome, razao_social) AS nome,
       data_inicio_atividade, cnae_fiscal_descricao, capital_social, data AS data_processamento
FROM merged
)
SELECT cnpj, pais, atividade_principal, atividades_secundarias, telefone, nome, data_inicio_atividade, cnae_fiscal_descricao, capital_social, data_processamento FROM company_snapshots
WHERE data_processamento NOT IN (SELECT data_processamento FROM new_rows)
UNION ALL
SELECT cnpj, pais, atividade_principal, atividades_secundarias, telefone, nome, data_inicio_atividade, cnae_fiscal_descricao, capital_social, data_processamento FROM new_rows
