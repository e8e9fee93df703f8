WITH outcomes AS (
    SELECT [
        clientnum IS NULL,
        count(clientnum) OVER (PARTITION BY clientnum) > 1,
        attrition_flag IN ('Existing Customer', 'Attrited Customer') IS NOT TRUE,
        (avg_utilization_ratio BETWEEN 0 AND 1) IS NOT TRUE,
        (months_inactive_12_mon BETWEEN 0 AND 12) IS NOT TRUE
    ]::INTEGER[] AS failures
    FROM bank_churners_raw
),
checks AS (
    SELECT
        unnest(['clientnum_present', 'clientnum_unique', 'status_known', 'utilization_in_range', 'inactivity_in_range'])
            AS rule,
        unnest(failures) = 1 AS failed,
        list_sum(failures) AS rules_failed
    FROM outcomes
)
SELECT
    rule, count(*) AS record_count, count(*) FILTER (failed) AS failed_count,
    count(*) FILTER (failed AND rules_failed = 1) AS only_failure_count
FROM checks
GROUP BY ALL
