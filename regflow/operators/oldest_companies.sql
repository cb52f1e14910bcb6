-- The ten companies with the earliest readable start date, ties broken by key.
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
),
dated AS (
    SELECT cnpj, nome, CASE WHEN regexp_full_match(data_inicio_atividade, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(data_inicio_atividade, '%Y-%m-%d') AS DATE) END AS start_date, capital_social FROM state
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY start_date, cnpj) AS INTEGER) AS rank,
           cnpj, nome, start_date, capital_social
    FROM dated WHERE start_date IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
