WITH cells AS (
    SELECT 'coffee_sales_raw' AS table_name, *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM coffee_sales_raw)
    UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'bank_churners_raw', *
    FROM (SELECT {'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM bank_churners_raw)
    UNPIVOT (cell FOR column_name IN (*))
),
typed AS (
    SELECT
        table_name, column_name, cell.type,
        CASE
            WHEN cell.type != 'DOUBLE' THEN cell.text
            WHEN cell.text = '-0.0' THEN '0.0'
            WHEN cell.text NOT LIKE '%nan' THEN cell.text
        END AS value
    FROM cells
)
SELECT
    table_name, column_name,
    count(*) AS row_count, count(*) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    min(TRY_CAST(value AS DOUBLE)) FILTER (type IN ('BIGINT', 'DOUBLE')) AS min_number,
    max(TRY_CAST(value AS DOUBLE)) FILTER (type IN ('BIGINT', 'DOUBLE')) AS max_number,
    min(TRY_CAST(value AS DATE)) FILTER (type = 'DATE') AS min_date,
    max(TRY_CAST(value AS DATE)) FILTER (type = 'DATE') AS max_date,
    (max(length(value)) FILTER (type = 'VARCHAR'))::INTEGER AS max_length
FROM typed
GROUP BY ALL
