WITH records AS (SELECT *, {{ is_churned }} AS is_churned, {{ risk_level }} AS level FROM bank_churners_raw)
SELECT
    dimension, coalesce(nullif(lower(trim(written, ' ')), ''), 'unknown') AS segment,
    count(*) AS record_count, sum(is_churned)::BIGINT AS churned_count,
    count(*) FILTER (level = 'High Risk') AS high_risk_count, avg(is_churned) AS churn_rate,
    avg(avg_utilization_ratio) FILTER (isfinite(avg_utilization_ratio)) AS avg_utilization
FROM records
UNPIVOT INCLUDE NULLS (
    written FOR dimension IN (gender, education_level, marital_status, income_category, card_category)
)
GROUP BY ALL
