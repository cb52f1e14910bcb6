-- Every capital change between consecutive processing dates of a company; null is a value.
WITH per_company AS (
    SELECT cnpj, data_processamento, max(capital_social) AS capital
    FROM company_snapshots WHERE cnpj IS NOT NULL
    GROUP BY cnpj, data_processamento
),
steps AS (
    SELECT cnpj, data_processamento,
           lag(data_processamento) OVER w AS previous_date,
           lag(capital) OVER w AS capital_before,
           capital AS capital_after
    FROM per_company
    WINDOW w AS (PARTITION BY cnpj ORDER BY data_processamento)
)
SELECT cnpj, data_processamento, previous_date, capital_before, capital_after
FROM steps
WHERE previous_date IS NOT NULL AND capital_before IS DISTINCT FROM capital_after
