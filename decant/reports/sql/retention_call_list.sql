WITH at_risk AS (
    SELECT coalesce(nullif(lower(trim(card_category, ' ')), ''), 'unknown') AS category, clientnum, total_trans_amt
    FROM bank_churners_raw
    WHERE clientnum IS NOT NULL AND attrition_flag = 'Existing Customer' AND {{ risk_level }} = 'High Risk'
    QUALIFY row_number() OVER (PARTITION BY clientnum ORDER BY total_trans_amt DESC NULLS LAST, category) = 1
)
SELECT
    category AS card_category,
    row_number() OVER (PARTITION BY category ORDER BY total_trans_amt DESC NULLS LAST, clientnum)::INTEGER AS rank,
    clientnum, total_trans_amt
FROM at_risk
QUALIFY rank <= 100
