-- Part of other statements: the raw sales lines that count, with their type, price and amount.
WITH lines AS (FROM coffee_sales_raw)
{{ pricing }}
