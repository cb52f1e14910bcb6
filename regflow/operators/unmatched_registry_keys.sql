-- Keys of a run date that only one registry knows.
-- with registry_records
,
rk AS (SELECT DISTINCT data, cnpj FROM r WHERE cnpj IS NOT NULL),
bk AS (SELECT DISTINCT data, cnpj FROM b WHERE cnpj IS NOT NULL)
SELECT coalesce(rk.data, bk.data) AS data, coalesce(rk.cnpj, bk.cnpj) AS cnpj,
       CASE WHEN bk.cnpj IS NULL THEN 'receita_only' ELSE 'brasil_api_only' END AS side
FROM rk FULL OUTER JOIN bk ON rk.data = bk.data AND rk.cnpj = bk.cnpj
WHERE rk.cnpj IS NULL OR bk.cnpj IS NULL
