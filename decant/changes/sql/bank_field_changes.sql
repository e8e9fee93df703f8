WITH history AS ({{ bank_customer_history }}),
fields AS (
    SELECT * REPLACE (if(value = '-0.0', '0.0', value) AS value)
    FROM (
        SELECT clientnum, valid_from, valid_to, COLUMNS(* EXCLUDE (clientnum, valid_from, valid_to))::VARCHAR
        FROM history
    )
    UNPIVOT INCLUDE NULLS (value FOR field IN (* EXCLUDE (clientnum, valid_from, valid_to)))
)
SELECT
    date_trunc('month', later.valid_from)::DATE AS month, later.field,
    count(*) AS change_count, count(DISTINCT later.clientnum) AS client_count
FROM fields earlier
JOIN fields later
    ON later.clientnum = earlier.clientnum AND later.field = earlier.field AND later.valid_from = earlier.valid_to
WHERE later.value IS DISTINCT FROM earlier.value
GROUP BY ALL
