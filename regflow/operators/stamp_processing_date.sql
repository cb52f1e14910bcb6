-- The merged rows of 2024-01-15 with that date as processing date.
-- with registry_records
SELECT r.cnpj, b.pais, coalesce(r.telefone, b.ddd_telefone_1, b.ddd_telefone_2) AS telefone,
       coalesce(r.nome, b.razao_social) AS nome, b.data_inicio_atividade, b.cnae_fiscal_descricao,
       b.capital_social, '2024-01-15' AS data_processamento
FROM r LEFT JOIN b ON b.data = r.data AND b.cnpj = r.cnpj
WHERE r.data = '2024-01-15'
