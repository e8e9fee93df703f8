WITH records AS (
    SELECT {{ risk_level }} AS churn_risk_level, months_on_book, {{ is_churned }} AS is_churned
    FROM bank_churners_raw
),
steps AS (
    SELECT
        churn_risk_level, months_on_book,
        (
            SELECT count(*) FROM records
            WHERE churn_risk_level = this.churn_risk_level AND months_on_book >= this.months_on_book
        ) AS at_risk_count,
        sum(is_churned)::BIGINT AS churned_count
    FROM records this
    WHERE months_on_book >= 0
    GROUP BY churn_risk_level, months_on_book
)
SELECT
    *,
    product(1 - churned_count / at_risk_count) OVER (PARTITION BY churn_risk_level ORDER BY months_on_book) AS survival
FROM steps
UNION ALL
SELECT churn_risk_level, NULL, count(*), sum(is_churned)::BIGINT, NULL
FROM records
WHERE months_on_book IS NULL OR months_on_book < 0
GROUP BY churn_risk_level
