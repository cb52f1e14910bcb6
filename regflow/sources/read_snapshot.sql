-- Stored snapshot rows of November 2023, repeats kept.
SELECT cnpj, pais, atividade_principal, atividades_secundarias, telefone, nome,
       data_inicio_atividade, cnae_fiscal_descricao, capital_social, data_processamento
FROM company_snapshots
WHERE data_processamento BETWEEN '2023-11-01' AND '2023-11-30'
