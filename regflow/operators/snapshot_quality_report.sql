-- Defect counts per processing date of the stored snapshot rows.
WITH distinct_rows AS (
    SELECT data_processamento, CAST(count(*) AS BIGINT) AS n
    FROM (SELECT DISTINCT * FROM company_snapshots)
    GROUP BY data_processamento
),
flags AS (
    SELECT *,
           coalesce(regexp_full_match(data_inicio_atividade, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    AND try_strptime(data_inicio_atividade, '%Y-%m-%d') IS NOT NULL, false) AS good_start
    FROM company_snapshots
)
SELECT f.data_processamento,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cnpj IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(DISTINCT cnpj) AS BIGINT) AS companies,
       CAST(count(*) - any_value(d.n) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE atividade_principal IS NULL) AS BIGINT) AS no_primary,
       CAST(count(*) FILTER (WHERE atividades_secundarias IS NULL) AS BIGINT) AS no_secondary,
       CAST(count(*) FILTER (WHERE telefone = '') AS BIGINT) AS empty_phone,
       CAST(count(*) FILTER (WHERE cnpj IS NOT NULL AND pais IS NULL AND data_inicio_atividade IS NULL
                             AND cnae_fiscal_descricao IS NULL AND capital_social IS NULL) AS BIGINT) AS no_brasil_match,
       CAST(count(*) FILTER (WHERE cnpj IS NOT NULL AND NOT good_start) AS BIGINT) AS bad_start_date
FROM flags f JOIN distinct_rows d ON f.data_processamento = d.data_processamento
GROUP BY f.data_processamento
