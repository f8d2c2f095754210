SELECT year, month, category, count(*) AS item_count,
       count(*) - count(valid_from) AS unlisted_count, sum(cents(price))::DOUBLE AS revenue
FROM fact_sales s
LEFT JOIN product_history h
       ON h.product_id = s.product_id AND order_purchase_timestamp >= valid_from
      AND order_purchase_timestamp < coalesce(valid_to, 'infinity')
GROUP BY ALL
