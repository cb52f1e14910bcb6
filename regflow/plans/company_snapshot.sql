-- The merged company table of every run date, from the chosen landed answers.
-- with registry_records
SELECT cnpj, pais, atividade_principal, atividades_secundarias,
       coalesce(telefone, ddd_telefone_1, ddd_telefone_2) AS telefone,
       coalesce(nome, razao_social) AS nome,
       data_inicio_atividade, cnae_fiscal_descricao, capital_social, data AS data_processamento
FROM merged
