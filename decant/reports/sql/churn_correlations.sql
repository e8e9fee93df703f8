WITH measures AS MATERIALIZED ({{ measure_values }}),
variables AS (
    SELECT record, measure, if(isfinite(value), value, NULL) AS value FROM measures
    UNION ALL
    SELECT DISTINCT record, 'is_churned', is_churned FROM measures
)
SELECT
    a.measure AS column_a, b.measure AS column_b, count(a.value + b.value) AS pair_count,
    nullif(corr(a.value, b.value), 'NaN') AS correlation
FROM variables a JOIN variables b ON a.record = b.record AND a.measure < b.measure
GROUP BY ALL
