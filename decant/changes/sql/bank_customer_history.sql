WITH changes AS (
    SELECT
        clientnum, changed_at, is_deleted,
        struct_pack(
            is_churned := {{ is_churned }},
            *COLUMNS(* EXCLUDE (change_id, changed_at, is_deleted, clientnum, attrition_flag))
        ) AS record
    FROM bank_churners_feed
    WHERE clientnum IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY clientnum, changed_at ORDER BY change_id DESC) = 1
),
turning_points AS (
    FROM changes
    WINDOW client AS (PARTITION BY clientnum ORDER BY changed_at)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER client OR record IS DISTINCT FROM lag(record) OVER client
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY clientnum ORDER BY changed_at) AS valid_to FROM turning_points
)
SELECT clientnum, unnest(record), changed_at AS valid_from, valid_to FROM periods WHERE NOT is_deleted
