WITH records AS (FROM bank_churners_raw WHERE clientnum IS NOT NULL),
fields AS (
    SELECT clientnum, column_name, count(DISTINCT value) > 1 AS differs
    FROM (SELECT clientnum, [COLUMNS(* EXCLUDE (clientnum))::VARCHAR] FROM records)
    UNPIVOT (value FOR column_name IN (* EXCLUDE (clientnum)))
    GROUP BY ALL
),
places AS (SELECT column_name, row_number() OVER () AS place FROM (DESCRIBE bank_churners_raw)),
differences AS (
    SELECT clientnum, coalesce(string_agg(column_name, ',' ORDER BY place) FILTER (differs), '') AS differing_columns
    FROM fields JOIN places USING (column_name)
    GROUP BY ALL
)
SELECT clientnum, count(*) AS record_count, count(DISTINCT records) AS version_count, differing_columns
FROM records JOIN differences USING (clientnum)
GROUP BY ALL
HAVING count(*) > 1
