SELECT seller_state, customer_state, count(*) AS item_count,
       sum(cents(freight_value))::DOUBLE AS freight, count(km) AS located_count, avg(km) AS mean_km,
       avg(epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400)
           FILTER (order_delivered_customer_date >= order_delivered_carrier_date) AS mean_transit_days
FROM sale_distances
JOIN silver_orders USING (order_id, customer_id)
GROUP BY ALL
