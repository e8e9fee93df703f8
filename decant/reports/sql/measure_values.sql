-- Part of other statements: a row for each numeric measure of each client record, nulls included.
FROM (
    SELECT
        row_number() OVER () AS record,
        {{ is_churned }} AS is_churned,
        COLUMNS(* EXCLUDE (
            clientnum, attrition_flag, gender, education_level, marital_status, income_category, card_category
        ))::DOUBLE
    FROM bank_churners_raw
)
UNPIVOT INCLUDE NULLS (value FOR measure IN (* EXCLUDE (record, is_churned)))
