WITH loaded AS (
    SELECT clientnum, arg_min(level, list_position(['High Risk', 'Medium Risk', 'Low Risk'], level)) AS level
    FROM (SELECT clientnum, {{ risk_level }} AS level FROM bank_churners_raw WHERE clientnum IS NOT NULL)
    GROUP BY clientnum
),
changed AS (SELECT clientnum, if(is_deleted, 'Absent', {{ risk_level }}) AS level FROM ({{ latest_changes }})),
pairs AS (
    SELECT
        coalesce(loaded.level, 'Absent') AS from_level, coalesce(changed.level, loaded.level) AS to_level,
        count(*) AS client_count
    FROM loaded FULL JOIN changed USING (clientnum)
    GROUP BY ALL
)
SELECT *, client_count / sum(client_count) OVER (PARTITION BY from_level) AS share FROM pairs
