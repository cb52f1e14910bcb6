-- Every valid primary label, and the first secondary label per run date and key.
-- with registry_records
SELECT data, kind, cnpj_atividade, label FROM labels WHERE kind = 'principal'
UNION ALL
SELECT data, 'secundaria', cnpj_atividade, min(label) FROM labels WHERE kind = 'secundaria'
GROUP BY data, cnpj_atividade
