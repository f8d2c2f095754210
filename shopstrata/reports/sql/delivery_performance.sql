SELECT state, date_trunc('month', purchased_at)::DATE AS purchase_month, count(*) AS order_count,
       avg(delivery_days) AS mean_days, quantile_cont(delivery_days, 0.5) AS median_days,
       quantile_cont(delivery_days, 0.9) AS p90_days, avg((delay_days > 0)::INTEGER) AS late_share
FROM order_summary
WHERE delivery_days IS NOT NULL
GROUP BY ALL
