-- Each valid activity element as '<code> - <text>'.
-- with registry_records
SELECT data, requested, cnpj_atividade, kind, position, label FROM labels
