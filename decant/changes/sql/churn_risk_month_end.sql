WITH months AS (SELECT DISTINCT date_trunc('month', changed_at)::DATE AS month FROM bank_churners_feed),
standing AS (
    FROM months JOIN bank_churners_feed ON changed_at < month + INTERVAL 1 MONTH
    WHERE clientnum IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY month, clientnum ORDER BY changed_at DESC, change_id DESC) = 1
),
records AS (
    FROM (SELECT unnest((SELECT list(month) FROM months)) AS month, * FROM bank_churners_raw)
    ANTI JOIN standing USING (month, clientnum)
    UNION ALL BY NAME
    FROM standing WHERE NOT is_deleted
)
SELECT
    month, {{ risk_level }} AS churn_risk_level,
    count(*) AS record_count, sum({{ is_churned }})::BIGINT AS churned_count
FROM records
GROUP BY ALL
