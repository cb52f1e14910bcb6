-- One row per response_id; copies are identical.
SELECT DISTINCT response_id, data, source, cnpj, requested_at, attempt, status, body, error
FROM lookup_responses
