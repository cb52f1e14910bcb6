-- Receita records with one row per valid primary label and their smallest secondary label.
-- with registry_records
SELECT data, requested, cnpj_raw AS cnpj, nome, telefone, atividade_principal, atividades_secundarias
FROM flat
