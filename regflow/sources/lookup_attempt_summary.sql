-- Per run date, source and key: attempts, first and last request, success, final status, lateness.
WITH ranked AS (
    SELECT *, (coalesce(status BETWEEN 200 AND 299, false) AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS success,
           row_number() OVER (PARTITION BY data, source, cnpj
                              ORDER BY requested_at DESC, response_id DESC) AS rn
    FROM lookup_responses
),
summary AS (
    SELECT data, source, cnpj,
           CAST(count(DISTINCT response_id) AS BIGINT) AS attempts,
           min(requested_at) AS first_requested_at,
           max(requested_at) AS last_requested_at,
           bool_or(success) AS succeeded,
           any_value(status) FILTER (WHERE rn = 1) AS final_status
    FROM ranked
    GROUP BY data, source, cnpj
)
SELECT data, source, cnpj, attempts, first_requested_at, last_requested_at, succeeded, final_status,
       CAST(timezone('UTC', last_requested_at) AS DATE)
         > CASE WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS late
FROM summary
