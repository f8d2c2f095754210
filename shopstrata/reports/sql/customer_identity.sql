WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, customer_unique_id AS buyer
    FROM raw_customers WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
), reach(origin, buyer) AS (
    SELECT DISTINCT buyer, buyer FROM accounts
    UNION
    SELECT origin, other.buyer
    FROM reach
    JOIN accounts own USING (buyer)
    JOIN accounts other USING (customer_id)
)
SELECT origin AS customer_unique_id, min(buyer) AS identity_id, count(*) AS identity_size
FROM reach
GROUP BY ALL
