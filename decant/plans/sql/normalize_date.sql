WITH cells AS (
    SELECT
        *,
        CASE
            WHEN date_time IS NOT NULL THEN 'datetime'
            WHEN date_text IS NOT NULL THEN 'text'
            WHEN NOT isnan(date_serial) THEN 'serial'
        END AS kind
    FROM coffee_sheet_rows
),
sheets AS (SELECT sheet_id, if(count(DISTINCT kind) = 1, min(kind), 'mixed') AS column_kind FROM cells GROUP BY ALL),
days AS (
    SELECT
        sheet_id, row_no, order_id, column_kind,
        CASE
            WHEN kind = 'datetime' THEN date_time::DATE
            WHEN kind = 'text' THEN texts.order_date
            WHEN column_kind = 'serial' THEN serials.order_date
        END AS day
    FROM cells
    JOIN sheets USING (sheet_id)
    LEFT JOIN ({{ text_to_date }}) texts USING (sheet_id, row_no)
    LEFT JOIN ({{ serial_to_date }}) serials USING (sheet_id, row_no)
)
SELECT * EXCLUDE (day), day::VARCHAR AS order_date FROM days WHERE day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11'
