SELECT d::DATE AS order_date, year(d)::INTEGER AS year, quarter(d)::INTEGER AS quarter,
       month(d)::INTEGER AS month, day(d)::INTEGER AS day,
       (dayofweek(d) + 1)::INTEGER AS weekday, isodow(d) >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS d
    FROM fact_sales
)
