WITH records AS (
    FROM bank_churners_raw ANTI JOIN bank_churners_feed USING (clientnum)
    UNION ALL BY NAME
    SELECT * EXCLUDE (change_id, is_deleted) FROM ({{ latest_changes }}) WHERE NOT is_deleted
)
SELECT clientnum, {{ is_churned }} AS is_churned, * EXCLUDE (clientnum, attrition_flag) FROM records
