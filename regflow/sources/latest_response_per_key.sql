-- Per run date, source and key: the latest successful attempt.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY data, source, cnpj
                                 ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM lookup_responses
    WHERE (coalesce(status BETWEEN 200 AND 299, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)
)
SELECT data, source, cnpj, response_id, requested_at, attempt, status, body
FROM ranked WHERE rn = 1
