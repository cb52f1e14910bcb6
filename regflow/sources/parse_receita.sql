-- Every successful Receita answer that fits its schema, as scalar fields and list sizes.
WITH success AS (
    SELECT DISTINCT response_id, data, source, cnpj, body FROM lookup_responses
    WHERE coalesce(status BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT response_id, data, cnpj AS requested,
       json_extract_string(body, '$.status') AS record_status,
       json_extract_string(body, '$.cnpj') AS cnpj,
       json_extract_string(body, '$.nome') AS nome,
       json_extract_string(body, '$.telefone') AS telefone,
       json_extract_string(body, '$.abertura') AS abertura,
       json_extract_string(body, '$.capital_social') AS capital_social,
       CASE WHEN json_type(body, '$.atividade_principal') = 'ARRAY' THEN CAST(json_array_length(body, '$.atividade_principal') AS INTEGER) END AS primary_count,
       CASE WHEN json_type(body, '$.atividades_secundarias') = 'ARRAY' THEN CAST(json_array_length(body, '$.atividades_secundarias') AS INTEGER) END AS secondary_count,
       CASE WHEN json_type(body, '$.qsa') = 'ARRAY' THEN CAST(json_array_length(body, '$.qsa') AS INTEGER) END AS partner_count,
       CAST(json_extract_string(body, '$.simples.optante') AS BOOLEAN) AS simples_optante
FROM success
WHERE source = 'receita'
    AND coalesce(json_type(body, '$.atividade_principal') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(body, '$.atividade_principal[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT'))), true)
        AND coalesce(json_type(body, '$.atividades_secundarias') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(body, '$.atividades_secundarias[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT'))), true)
        AND coalesce(json_type(body, '$.qsa') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(body, '$.qsa[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT'))), true)
        AND coalesce(json_type(body, '$.simples') IN ('OBJECT', 'NULL'), true)
        AND coalesce(json_type(body, '$.simples.optante') IN ('BOOLEAN', 'NULL'), true)
        AND coalesce(json_type(body, '$.simei') IN ('OBJECT', 'NULL'), true)
        AND coalesce(json_type(body, '$.simei.optante') IN ('BOOLEAN', 'NULL'), true)
        AND coalesce(json_type(body, '$.billing') IN ('OBJECT', 'NULL'), true)
        AND coalesce(json_type(body, '$.billing.free') IN ('BOOLEAN', 'NULL'), true)
        AND coalesce(json_type(body, '$.billing.database') IN ('BOOLEAN', 'NULL'), true)
