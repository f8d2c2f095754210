WITH lives AS (
    SELECT purchased_at::DATE AS bought, delivered_at::DATE AS arrived, estimated_at::DATE AS promised
    FROM order_summary
    WHERE purchased_at IS NOT NULL AND (delivered_at IS NULL OR delivered_at >= purchased_at)
      AND coalesce(order_status, '') NOT IN ('canceled', 'out_of_stock')
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS d FROM lives
)
SELECT d AS backlog_date, count(*) FILTER (bought = d) AS opened, count(*) FILTER (arrived = d) AS closed,
       count(*) FILTER (bought <= d AND (arrived IS NULL OR arrived > d)) AS open_orders,
       count(*) FILTER (bought <= d AND (arrived IS NULL OR arrived > d) AND promised < d)
           AS overdue_orders
FROM days, lives
GROUP BY ALL
