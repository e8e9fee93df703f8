WITH parsed AS (
    SELECT
        sheet_id, row_no, trim(date_text, ' ') AS written,
        CASE
            WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_strptime(left(written, 10), '%Y-%m-%d')
            WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}') THEN try_strptime(written, '%m/%d/%Y')
        END::DATE AS day
    FROM coffee_sheet_rows
    WHERE date_text IS NOT NULL
)
SELECT sheet_id, row_no, if(day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11', day, NULL) AS order_date
FROM parsed
