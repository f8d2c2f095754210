SELECT year, category,
       (row_number() OVER (PARTITION BY year, category ORDER BY amount DESC, product_id))::INTEGER
           AS position,
       product_id, item_count, amount::DOUBLE AS revenue
FROM (
    SELECT year, category, product_id, count(*) AS item_count, sum(cents(price)) AS amount
    FROM sales_wide WHERE year IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
QUALIFY position <= 10
