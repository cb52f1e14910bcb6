-- Every successful Brasil API answer that fits its schema, as scalar fields and list sizes.
WITH success AS (
    SELECT DISTINCT response_id, data, source, cnpj, body FROM lookup_responses
    WHERE coalesce(status BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT response_id, data, cnpj AS requested,
       json_extract_string(body, '$.cnpj') AS cnpj,
       json_extract_string(body, '$.pais') AS pais,
       json_extract_string(body, '$.razao_social') AS razao_social,
       json_extract_string(body, '$.ddd_telefone_1') AS ddd_telefone_1,
       json_extract_string(body, '$.ddd_telefone_2') AS ddd_telefone_2,
       json_extract_string(body, '$.data_inicio_atividade') AS data_inicio_atividade,
       CAST(json_extract_string(body, '$.cnae_fiscal') AS BIGINT) AS cnae_fiscal,
       json_extract_string(body, '$.cnae_fiscal_descricao') AS cnae_fiscal_descricao,
       CAST(json_extract_string(body, '$.capital_social') AS BIGINT) AS capital_social,
       json_extract_string(body, '$.opcao_pelo_simples') AS opcao_pelo_simples,
       CASE WHEN json_type(body, '$.qsa') = 'ARRAY' THEN CAST(json_array_length(body, '$.qsa') AS INTEGER) END AS partner_count,
       CASE WHEN json_type(body, '$.cnaes_secundarios') = 'ARRAY' THEN CAST(json_array_length(body, '$.cnaes_secundarios') AS INTEGER) END AS secondary_count,
       CASE WHEN json_type(body, '$.regime_tributario') = 'ARRAY' THEN CAST(json_array_length(body, '$.regime_tributario') AS INTEGER) END AS regime_count
FROM success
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
