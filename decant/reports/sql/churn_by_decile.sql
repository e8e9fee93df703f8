WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY measure ORDER BY value) - 1 AS below,
        1 + 10 * below // count(*) OVER (PARTITION BY measure) AS decile
    FROM ({{ measure_values }})
    WHERE isfinite(value)
)
SELECT
    measure, decile::INTEGER AS decile, min(value) AS min_value, max(value) AS max_value,
    count(*) AS record_count, sum(is_churned)::BIGINT AS churned_count, avg(is_churned) AS churn_rate
FROM ranked
GROUP BY ALL
