-- Receita companies merged with the Brasil API record of the same date and key.
-- with registry_records
SELECT r.data, r.cnpj, b.pais, coalesce(r.telefone, b.ddd_telefone_1, b.ddd_telefone_2) AS telefone,
       coalesce(r.nome, b.razao_social) AS nome, b.data_inicio_atividade, b.cnae_fiscal_descricao,
       b.capital_social
FROM r LEFT JOIN b ON b.data = r.data AND b.cnpj = r.cnpj
