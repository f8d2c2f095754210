SELECT year, category, customer_state, seller_state,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       sum(cents(price))::DOUBLE AS revenue, sum(cents(freight_value))::DOUBLE AS freight
FROM sales_wide
GROUP BY ALL
