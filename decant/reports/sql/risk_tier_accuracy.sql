WITH records AS (SELECT {{ risk_level }} AS churn_risk_level, {{ is_churned }} AS is_churned FROM bank_churners_raw)
SELECT
    churn_risk_level, count(*) AS record_count, sum(is_churned)::BIGINT AS churned_count, avg(is_churned) AS churn_rate,
    sum(is_churned) / (SELECT nullif(sum(is_churned), 0) FROM records) AS share_of_churn,
    avg(is_churned) / (SELECT nullif(avg(is_churned), 0) FROM records) AS lift
FROM records
GROUP BY churn_risk_level
