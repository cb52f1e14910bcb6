WITH success AS (
    SELECT * FROM lookup_responses
    WHERE coalesce(status BETWEEN 200 AND 299, false)
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
chosen AS (
    SELECT data, source, cnpj AS requested, response_id, body
    FROM (SELECT *, row_number() OVER (PARTITION BY data, source, cnpj
                                       ORDER BY requested_at DESC, response_id DESC) AS rn
          FROM success)
    WHERE rn = 1
),
-- with record steps
