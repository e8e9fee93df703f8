SELECT
    clientnum, customer_age, income_category, total_trans_ct, avg_utilization_ratio,
    {{ risk_level }} AS churn_risk_level
FROM bank_churners_raw
