-- Snapshot rows of every worklist date that succeeds; failed dates give none.
-- with backfill steps
SELECT cnpj, pais, atividade_principal, atividades_secundarias, telefone, nome, data_inicio_atividade, cnae_fiscal_descricao, capital_social, data_processamento FROM built
