WITH listed AS (
    SELECT DISTINCT data, regexp_replace(trim(t.token, ' '), '[./-]', '', 'g') AS cnpj
    FROM worklist, unnest(string_split(regexp_replace(regexp_replace(lista_cnpjs, '^' || '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+', ''), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' || '+$', ''), ',')) AS t(token)
    WHERE lista_cnpjs IS NOT NULL
),
keys AS (SELECT * FROM listed WHERE cnpj <> ''),
attempts AS (
    SELECT l.* FROM lookup_responses l
    WHERE l.source IN ('receita', 'brasil_api') 
      AND EXISTS (SELECT 1 FROM keys k WHERE k.data = l.data AND k.cnpj = l.cnpj)
),
success AS (
    SELECT * FROM attempts
    WHERE coalesce(status BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
chosen AS (
    SELECT data, source, cnpj AS requested, response_id, body
    FROM (SELECT *, row_number() OVER (PARTITION BY data, source, cnpj
                                       ORDER BY requested_at DESC, response_id DESC) AS rn
          FROM success)
    WHERE rn = 1
),
-- with record steps
,
dates AS (SELECT DISTINCT data FROM worklist),
failed AS (
    SELECT data FROM dates
    WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.data = dates.data)
       OR NOT EXISTS (SELECT 1 FROM success s WHERE s.data = dates.data)
       OR EXISTS (SELECT 1 FROM chosen c WHERE c.data = dates.data AND c.source = 'brasil_api'
                  AND NOT (coalesce(json_type(c.body, '$.codigo_porte') = 'NULL' OR (json_type(c.body, '$.codigo_porte') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.codigo_porte') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.codigo_municipio') = 'NULL' OR (json_type(c.body, '$.codigo_municipio') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.codigo_municipio') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.situacao_cadastral') = 'NULL' OR (json_type(c.body, '$.situacao_cadastral') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.situacao_cadastral') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.codigo_municipio_ibge') = 'NULL' OR (json_type(c.body, '$.codigo_municipio_ibge') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.codigo_municipio_ibge') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.codigo_natureza_juridica') = 'NULL' OR (json_type(c.body, '$.codigo_natureza_juridica') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.codigo_natureza_juridica') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.motivo_situacao_cadastral') = 'NULL' OR (json_type(c.body, '$.motivo_situacao_cadastral') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.motivo_situacao_cadastral') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.identificador_matriz_filial') = 'NULL' OR (json_type(c.body, '$.identificador_matriz_filial') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.identificador_matriz_filial') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.qualificacao_do_responsavel') = 'NULL' OR (json_type(c.body, '$.qualificacao_do_responsavel') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.qualificacao_do_responsavel') AS INTEGER) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.cnae_fiscal') = 'NULL' OR (json_type(c.body, '$.cnae_fiscal') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.cnae_fiscal') AS BIGINT) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.capital_social') = 'NULL' OR (json_type(c.body, '$.capital_social') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(c.body, '$.capital_social') AS BIGINT) IS NOT NULL), true)
        AND coalesce(json_type(c.body, '$.qsa') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(c.body, '$.qsa[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.codigo_faixa_etaria') = 'NULL' OR (json_type(e, '$.codigo_faixa_etaria') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo_faixa_etaria') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.identificador_de_socio') = 'NULL' OR (json_type(e, '$.identificador_de_socio') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.identificador_de_socio') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.codigo_qualificacao_socio') = 'NULL' OR (json_type(e, '$.codigo_qualificacao_socio') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo_qualificacao_socio') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.codigo_qualificacao_representante_legal') = 'NULL' OR (json_type(e, '$.codigo_qualificacao_representante_legal') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo_qualificacao_representante_legal') AS INTEGER) IS NOT NULL), true)))), true)
        AND coalesce(json_type(c.body, '$.cnaes_secundarios') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(c.body, '$.cnaes_secundarios[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.codigo') = 'NULL' OR (json_type(e, '$.codigo') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.codigo') AS BIGINT) IS NOT NULL), true)))), true)
        AND coalesce(json_type(c.body, '$.regime_tributario') IN ('ARRAY', 'NULL'), true)
        AND coalesce(list_bool_and(list_transform(json_extract(c.body, '$.regime_tributario[*]'), lambda e: json_type(e) = 'NULL' OR (json_type(e) = 'OBJECT' AND coalesce(json_type(e, '$.ano') = 'NULL' OR (json_type(e, '$.ano') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.ano') AS INTEGER) IS NOT NULL), true) AND coalesce(json_type(e, '$.quantidade_de_escrituracoes') = 'NULL' OR (json_type(e, '$.quantidade_de_escrituracoes') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.quantidade_de_escrituracoes') AS INTEGER) IS NOT NULL), true)))), true)))
),
built AS (
    SELECT cnpj, pais, atividade_principal, atividades_secundarias,
           coalesce(telefone, ddd_telefone_1, ddd_telefone_2) AS telefone,
           coalesce(nome, razao_social) AS nome,
           data_inicio_atividade, cnae_fiscal_descricao, capital_social, data AS data_processamento
    FROM merged
    WHERE data NOT IN (SELECT data FROM failed)
),
all_rows AS (SELECT cnpj, pais, atividade_principal, atividades_secundarias, telefone, nome, data_inicio_atividade, cnae_fiscal_descricao, capital_social, data_processamento FROM company_snapshots UNION ALL SELECT cnpj, pais, atividade_principal, atividades_secundarias, telefone, nome, data_inicio_atividade, cnae_fiscal_descricao, capital_social, data_processamento FROM built)
