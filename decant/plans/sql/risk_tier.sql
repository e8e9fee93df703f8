SELECT clientnum, avg_utilization_ratio, months_inactive_12_mon, {{ risk_level }} AS churn_risk_level
FROM bank_churners_raw
