r AS (
    SELECT data, requested, response_id, body,
           json_extract_string(body, '$.cnpj') AS cnpj_raw,
           regexp_replace(json_extract_string(body, '$.cnpj'), '[./-]', '', 'g') AS cnpj,
           json_extract_string(body, '$.nome') AS nome,
           json_extract_string(body, '$.telefone') AS telefone
    FROM chosen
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
),
b AS (
    SELECT data, requested, response_id,
           json_extract_string(body, '$.cnpj') AS cnpj,
           json_extract_string(body, '$.pais') AS pais,
           json_extract_string(body, '$.razao_social') AS razao_social,
           json_extract_string(body, '$.ddd_telefone_1') AS ddd_telefone_1,
           json_extract_string(body, '$.ddd_telefone_2') AS ddd_telefone_2,
           json_extract_string(body, '$.data_inicio_atividade') AS data_inicio_atividade,
           json_extract_string(body, '$.cnae_fiscal_descricao') AS cnae_fiscal_descricao,
           CAST(json_extract_string(body, '$.capital_social') AS BIGINT) AS capital_social
    FROM chosen
    WHERE source = 'brasil_api'
        AND coalesce(json_type(body, '$.codigo_porte') = 'NULL' OR (json_type(body, '$.codigo_porte') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.codigo_porte') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.codigo_municipio') = 'NULL' OR (json_type(body, '$.codigo_municipio') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.codigo_municipio') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.situacao_cadastral') = 'NULL' OR (json_type(body, '$.situacao_cadastral') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.situacao_cadastral') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.codigo_municipio_ibge') = 'NULL' OR (json_type(body, '$.codigo_municipio_ibge') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.codigo_municipio_ibge') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.codigo_natureza_juridica') = 'NULL' OR (json_type(body, '$.codigo_natureza_juridica') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.codigo_natureza_juridica') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.motivo_situacao_cadastral') = 'NULL' OR (json_type(body, '$.motivo_situacao_cadastral') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.motivo_situacao_cadastral') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.identificador_matriz_filial') = 'NULL' OR (json_type(body, '$.identificador_matriz_filial') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.identificador_matriz_filial') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.qualificacao_do_responsavel') = 'NULL' OR (json_type(body, '$.qualificacao_do_responsavel') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.qualificacao_do_responsavel') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.cnae_fiscal') = 'NULL' OR (json_type(body, '$.cnae_fiscal') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.cnae_fiscal') AS BIGINT) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.capital_social') = 'NULL' OR (json_type(body, '$.capital_social') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(body, '$.capital_social') AS BIGINT) IS NOT NULL), true)
        AND coalesce(json_type(body, '$.qsa') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(body, '$.qsa[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.codigo_faixa_etaria') = 'NULL' OR (json_type(e, '$.codigo_faixa_etaria') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo_faixa_etaria') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.identificador_de_socio') = 'NULL' OR (json_type(e, '$.identificador_de_socio') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.identificador_de_socio') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.codigo_qualificacao_socio') = 'NULL' OR (json_type(e, '$.codigo_qualificacao_socio') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo_qualificacao_socio') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.codigo_qualificacao_representante_legal') = 'NULL' OR (json_type(e, '$.codigo_qualificacao_representante_legal') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo_qualificacao_representante_legal') AS INTEGER) IS NOT NULL), true)))), true)
        AND coalesce(json_type(body, '$.cnaes_secundarios') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(body, '$.cnaes_secundarios[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.codigo') = 'NULL' OR (json_type(e, '$.codigo') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo') AS BIGINT) IS NOT NULL), true)))), true)
        AND coalesce(json_type(body, '$.regime_tributario') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(body, '$.regime_tributario[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.ano') = 'NULL' OR (json_type(e, '$.ano') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.ano') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.quantidade_de_escrituracoes') = 'NULL' OR (json_type(e, '$.quantidade_de_escrituracoes') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.quantidade_de_escrituracoes') AS INTEGER) IS NOT NULL), true)))), true)
),
elements AS (
    SELECT r.data, r.requested, r.cnpj_raw AS cnpj_atividade, k.kind,
           CAST(k.position AS INTEGER) AS position,
           json_extract_string(k.element, '$.code') AS code,
           json_extract_string(k.element, '$.text') AS text
    FROM r,
         (SELECT 'principal' AS kind, unnest(json_extract(r.body, '$.atividade_principal[*]')) AS element,
                 unnest(range(len(json_extract(r.body, '$.atividade_principal[*]')))) AS position
          UNION ALL
          SELECT 'secundaria', unnest(json_extract(r.body, '$.atividades_secundarias[*]')),
                 unnest(range(len(json_extract(r.body, '$.atividades_secundarias[*]'))))) k
),
valid AS (
    SELECT * FROM elements
    WHERE code IS NOT NULL AND trim(code, ' ') <> '' AND text IS NOT NULL AND trim(text, ' ') <> ''
),
labels AS (
    SELECT data, requested, cnpj_atividade, kind, position, code || ' - ' || text AS label FROM valid
),
principal AS (SELECT data, requested, label FROM labels WHERE kind = 'principal'),
secondary AS (
    SELECT data, requested, min(label) AS label FROM labels WHERE kind = 'secundaria' GROUP BY data, requested
),
flat AS (
    SELECT r.data, r.requested, r.cnpj_raw, r.cnpj, r.nome, r.telefone,
           p.label AS atividade_principal, s.label AS atividades_secundarias
    FROM r
    LEFT JOIN principal p ON p.data = r.data AND p.requested = r.requested
    LEFT JOIN secondary s ON s.data = r.data AND s.requested = r.requested
),
merged AS (
    SELECT f.*, b.pais, b.ddd_telefone_1, b.ddd_telefone_2, b.razao_social, b.data_inicio_atividade,
           b.cnae_fiscal_descricao, b.capital_social, b.cnpj IS NOT NULL AS matched
    FROM flat f LEFT JOIN b ON b.data = f.data AND b.cnpj = f.cnpj
)
