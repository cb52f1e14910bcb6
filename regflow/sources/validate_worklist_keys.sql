-- Every listed key of every date with the check digits its first twelve digits call for.
-- with backfill steps
,
digits AS (
    SELECT data, cnpj,
           CASE WHEN regexp_full_match(cnpj, '[0-9]{14}')
                THEN list_transform(range(1, 13), lambda i: TRY_CAST(substr(cnpj, i, 1) AS BIGINT)) END AS d
    FROM keys
),
first_digit AS (
    SELECT *, (11 - greatest(list_dot_product(d::DOUBLE[], [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]::DOUBLE[])::BIGINT % 11, 1)) % 10 AS one
    FROM digits
),
both_digits AS (
    SELECT *, (11 - greatest(list_dot_product((CASE WHEN d IS NOT NULL THEN list_append(d, one) END)::DOUBLE[], [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]::DOUBLE[])::BIGINT % 11, 1)) % 10 AS two
    FROM first_digit
)
SELECT data, cnpj, CASE WHEN d IS NOT NULL THEN CAST(one AS VARCHAR) || CAST(two AS VARCHAR) END AS expected_digits,
       coalesce(right(cnpj, 2) = CAST(one AS VARCHAR) || CAST(two AS VARCHAR), false) AS valid
FROM both_digits
