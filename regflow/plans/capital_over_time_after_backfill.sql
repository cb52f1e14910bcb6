-- Companies and capital per processing date over the history and every newly built date.
-- with backfill steps
,
per_company AS (
    SELECT cnpj, data_processamento, max(capital_social) AS capital_social
    FROM all_rows WHERE cnpj IS NOT NULL
    GROUP BY cnpj, data_processamento
)
SELECT data_processamento, CAST(count(*) AS BIGINT) AS companies,
       CAST(sum(capital_social) AS BIGINT) AS total_capital
FROM per_company GROUP BY data_processamento
