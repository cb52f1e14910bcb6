-- Receita rows joined to the principal labels of the same date and punctuated key.
-- with registry_records
SELECT r.data, r.requested, r.cnpj_raw AS cnpj, r.nome, r.telefone, l.label AS atividade_principal
FROM r LEFT JOIN labels l
  ON l.kind = 'principal' AND l.data = r.data AND l.cnpj_atividade = r.cnpj_raw
