-- Companies and total capital per processing date, each company once per date.
WITH per_company AS (
    SELECT cnpj, data_processamento, max(capital_social) AS capital_social
    FROM company_snapshots WHERE cnpj IS NOT NULL
    GROUP BY cnpj, data_processamento
)
SELECT data_processamento,
       CAST(count(*) AS BIGINT) AS companies,
       CAST(sum(capital_social) AS BIGINT) AS total_capital
FROM per_company
GROUP BY data_processamento
