WITH records AS (
    SELECT 1 AS loaded, * FROM bank_churners_raw
    UNION ALL
    SELECT 0, * EXCLUDE (change_id, changed_at, is_deleted) FROM ({{ latest_changes }}) WHERE NOT is_deleted
),
measured AS (
    FROM (
        SELECT loaded, COLUMNS(* EXCLUDE (
            loaded, clientnum, attrition_flag, gender, education_level, marital_status, income_category, card_category
        ))::DOUBLE
        FROM records
    )
    UNPIVOT (value FOR measure IN (* EXCLUDE (loaded)))
    WHERE isfinite(value)
),
ranked AS (
    SELECT
        *,
        sum(loaded) OVER (PARTITION BY measure ORDER BY value)
            - sum(loaded) OVER (PARTITION BY measure, value) AS below,
        sum(loaded) OVER (PARTITION BY measure)::BIGINT AS loaded_count,
        sum(1 - loaded) OVER (PARTITION BY measure)::BIGINT AS changed_count
    FROM measured
),
deciles AS (
    SELECT
        measure, loaded_count, changed_count,
        (sum(loaded) + 0.5::DOUBLE) / loaded_count AS loaded_share,
        (sum(1 - loaded) + 0.5::DOUBLE) / changed_count AS changed_share
    FROM ranked
    WHERE loaded_count > 0 AND changed_count > 0
    GROUP BY measure, loaded_count, changed_count, least(10 * below // loaded_count, 9)
)
SELECT
    measure, loaded_count, changed_count,
    sum((changed_share - loaded_share) * ln(changed_share / loaded_share)) AS stability_index,
    CASE WHEN stability_index < 0.1 THEN 'stable' WHEN stability_index < 0.25 THEN 'watch' ELSE 'shifted' END AS verdict
FROM deciles
GROUP BY measure, loaded_count, changed_count
