-- One row per element of both activity arrays of every chosen Receita record.
-- with registry_records
SELECT data, requested, cnpj_atividade, kind, position, code, text FROM elements
