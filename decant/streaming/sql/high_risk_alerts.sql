WITH changes AS (
    SELECT DISTINCT ON (change_id) *, if(is_deleted, 'Absent', {{ risk_level }}) AS level
    FROM bank_churners_feed
    WHERE clientnum IS NOT NULL
)
SELECT
    change_id, clientnum, changed_at,
    lag(level, 1, 'Absent') OVER (PARTITION BY clientnum ORDER BY changed_at, change_id) AS previous_level,
    avg_utilization_ratio, months_inactive_12_mon
FROM changes
QUALIFY level = 'High Risk' AND previous_level != 'High Risk'
