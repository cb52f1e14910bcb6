-- The smallest secondary label per run date and punctuated key.
-- with registry_records
SELECT data, cnpj_atividade, min(label) AS atividades_secundarias
FROM labels WHERE kind = 'secundaria'
GROUP BY data, cnpj_atividade
