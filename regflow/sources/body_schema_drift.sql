-- Top-level fields of successful answers that the source's fixed schema does not declare.
WITH receita_fields(field) AS (VALUES ('status'), ('ultima_atualizacao'), ('cnpj'), ('tipo'), ('porte'), ('nome'), ('fantasia'), ('abertura'), ('atividade_principal'), ('atividades_secundarias'), ('natureza_juridica'), ('logradouro'), ('numero'), ('complemento'), ('cep'), ('bairro'), ('municipio'), ('uf'), ('email'), ('telefone'), ('efr'), ('situacao'), ('data_situacao'), ('motivo_situacao'), ('situacao_especial'), ('data_situacao_especial'), ('capital_social'), ('qsa'), ('simples'), ('simei'), ('billing')),
brasil_api_fields(field) AS (VALUES ('uf'), ('cep'), ('cnpj'), ('pais'), ('email'), ('porte'), ('bairro'), ('numero'), ('ddd_fax'), ('municipio'), ('logradouro'), ('cnae_fiscal'), ('codigo_pais'), ('complemento'), ('codigo_porte'), ('razao_social'), ('nome_fantasia'), ('capital_social'), ('ddd_telefone_1'), ('ddd_telefone_2'), ('opcao_pelo_mei'), ('descricao_porte'), ('codigo_municipio'), ('natureza_juridica'), ('situacao_especial'), ('opcao_pelo_simples'), ('situacao_cadastral'), ('data_opcao_pelo_mei'), ('data_exclusao_do_mei'), ('cnae_fiscal_descricao'), ('codigo_municipio_ibge'), ('data_inicio_atividade'), ('data_situacao_especial'), ('data_opcao_pelo_simples'), ('data_situacao_cadastral'), ('nome_cidade_no_exterior'), ('codigo_natureza_juridica'), ('data_exclusao_do_simples'), ('motivo_situacao_cadastral'), ('ente_federativo_responsavel'), ('identificador_matriz_filial'), ('qualificacao_do_responsavel'), ('descricao_situacao_cadastral'), ('descricao_tipo_de_logradouro'), ('descricao_motivo_situacao_cadastral'), ('descricao_identificador_matriz_filial'), ('qsa'), ('cnaes_secundarios'), ('regime_tributario')),
success AS (
    SELECT DISTINCT response_id, data, source, body FROM lookup_responses
    WHERE source IN ('receita', 'brasil_api')
      AND coalesce(status BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
fields AS (SELECT response_id, data, source, unnest(json_keys(body)) AS field FROM success)
SELECT source, field, CAST(count(DISTINCT response_id) AS BIGINT) AS bodies, min(data) AS first_seen
FROM fields f
WHERE (source = 'receita' AND field NOT IN (SELECT field FROM receita_fields))
   OR (source = 'brasil_api' AND field NOT IN (SELECT field FROM brasil_api_fields))
GROUP BY source, field
