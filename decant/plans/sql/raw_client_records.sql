SELECT * REPLACE (
    nullif(credit_limit, 'NaN') AS credit_limit,
    nullif(avg_open_to_buy, 'NaN') AS avg_open_to_buy,
    nullif(total_amt_chng_q4_q1, 'NaN') AS total_amt_chng_q4_q1,
    nullif(total_ct_chng_q4_q1, 'NaN') AS total_ct_chng_q4_q1,
    nullif(avg_utilization_ratio, 'NaN') AS avg_utilization_ratio
)
FROM bank_churners_raw
