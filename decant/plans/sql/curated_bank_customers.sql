SELECT clientnum, {{ is_churned }} AS is_churned, * EXCLUDE (clientnum, attrition_flag) FROM bank_churners_raw
