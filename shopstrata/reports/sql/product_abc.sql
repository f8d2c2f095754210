WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(amount) OVER best_first AS so_far,
           sum(amount) OVER () AS total
    FROM (
        SELECT product_id, sum(cents(price)) AS amount
        FROM fact_sales WHERE product_id IS NOT NULL GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS revenue, position,
       so_far::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN so_far - amount < total * 0.80 THEN 'A'
            WHEN so_far - amount < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
