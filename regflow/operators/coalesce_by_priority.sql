-- Phone and name from the first source that has them, with where each came from.
-- with registry_records
,
pairs AS (
    SELECT r.data, r.requested, r.cnpj, r.nome, r.telefone, b.ddd_telefone_1, b.ddd_telefone_2, b.razao_social
    FROM r LEFT JOIN b ON b.data = r.data AND b.cnpj = r.cnpj
)
SELECT data, requested, cnpj,
       coalesce(telefone, ddd_telefone_1, ddd_telefone_2) AS telefone,
       CASE WHEN telefone IS NOT NULL THEN 'receita'
            WHEN ddd_telefone_1 IS NOT NULL THEN 'brasil_api_1'
            WHEN ddd_telefone_2 IS NOT NULL THEN 'brasil_api_2' END AS telefone_from,
       coalesce(nome, razao_social) AS nome,
       CASE WHEN nome IS NOT NULL THEN 'receita'
            WHEN razao_social IS NOT NULL THEN 'brasil_api' END AS nome_from
FROM pairs
