WITH months AS (
    SELECT year, month, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
           sum(cents(price))::DOUBLE AS revenue
    FROM fact_sales GROUP BY ALL
)
SELECT this.*, this.revenue / nullif(last_month.revenue, 0) AS month_ratio,
       this.revenue / nullif(last_year.revenue, 0) AS year_ratio
FROM months this
LEFT JOIN months last_month
       ON last_month.year * 12 + last_month.month + 1 = this.year * 12 + this.month
LEFT JOIN months last_year ON last_year.year + 1 = this.year AND last_year.month = this.month
