SELECT grouping(year, category, customer_state)::INTEGER AS rolled_up, year, category, customer_state,
       count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count, sum(cents(price))::DOUBLE AS revenue
FROM sales_wide
GROUP BY CUBE (year, category, customer_state)
HAVING count(*) > 0
