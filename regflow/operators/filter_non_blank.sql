-- The activity elements whose code and text carry content (U+0020 trimmed only).
-- with registry_records
SELECT data, requested, cnpj_atividade, kind, position, code, text FROM valid
