-- Receita keys of the chosen records with '.', '/' and '-' removed.
-- with registry_records
SELECT data, requested, cnpj_raw, cnpj FROM r
