WITH records AS (SELECT *, {{ is_churned }} AS is_churned FROM bank_churners_raw),
grid AS (SELECT p::INTEGER AS utilization_percent, unnest(range(7))::INTEGER AS inactive_months FROM range(1, 51) r(p)),
counted AS (
    SELECT
        utilization_percent, inactive_months,
        count(is_churned) AS flagged_count, count(*) FILTER (is_churned = 1) AS hit_count,
        (SELECT count(*) FROM records WHERE is_churned = 1) AS churned
    FROM grid
    LEFT JOIN records ON avg_utilization_ratio < utilization_percent / 100 AND months_inactive_12_mon > inactive_months
    GROUP BY utilization_percent, inactive_months
)
SELECT
    * EXCLUDE (churned),
    hit_count / nullif(flagged_count, 0) AS precision_score,
    hit_count / nullif(churned, 0) AS recall_score,
    2 * hit_count / nullif(flagged_count + churned, 0) AS f1_score
FROM counted
