WITH RECURSIVE uses AS (
    SELECT DISTINCT
        customer_id,
        if(contains(email, '@'),
            translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), NULL)
            AS address
    FROM coffee_sales_raw
    WHERE customer_id != ''
),
spokes AS (SELECT customer_id, min(customer_id) OVER (PARTITION BY address) AS hub FROM uses WHERE address IS NOT NULL),
links AS (SELECT customer_id AS here, hub AS there FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id
    FROM uses
    WHERE customer_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = customer_id AND there > origin
),
grouped AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM grouped
