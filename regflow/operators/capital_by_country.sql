-- Companies and total share capital per country, each company once with its latest values.
WITH state AS (
    SELECT k.cnpj, k.data_processamento,
           max(k.pais) AS pais, max(k.nome) AS nome, max(k.telefone) AS telefone,
           max(k.data_inicio_atividade) AS data_inicio_atividade,
           max(k.cnae_fiscal_descricao) AS cnae_fiscal_descricao,
           max(k.capital_social) AS capital_social,
           max(k.atividades_secundarias) AS atividades_secundarias,
           CAST(count(DISTINCT k.atividade_principal) AS BIGINT) AS primary_activities
    FROM company_snapshots k
    JOIN (SELECT cnpj, max(data_processamento) AS last_date
          FROM company_snapshots WHERE cnpj IS NOT NULL GROUP BY cnpj) l
      ON k.cnpj = l.cnpj AND k.data_processamento = l.last_date
    GROUP BY k.cnpj, k.data_processamento
)
SELECT pais, CAST(count(*) AS BIGINT) AS companies, CAST(sum(capital_social) AS BIGINT) AS total_capital
FROM state
GROUP BY pais
