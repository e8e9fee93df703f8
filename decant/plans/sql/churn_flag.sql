SELECT clientnum, attrition_flag, {{ is_churned }} AS is_churned FROM bank_churners_raw
