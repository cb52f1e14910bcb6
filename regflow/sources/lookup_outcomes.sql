-- Attempts and keys per run date, source and outcome.
WITH classified AS (
    SELECT DISTINCT response_id, data, source, cnpj,
           CASE WHEN status IS NULL THEN 'transport_error'
                WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
                WHEN (coalesce(status BETWEEN 200 AND 299, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) THEN 'ok'
                ELSE 'bad_body' END AS outcome
    FROM lookup_responses
)
SELECT data, source, outcome,
       CAST(count(DISTINCT response_id) AS BIGINT) AS attempts,
       CAST(count(DISTINCT cnpj) AS BIGINT) AS keys
FROM classified
GROUP BY data, source, outcome
