SELECT category, count(*) AS review_count, avg(review_score) AS mean_score,
       avg((review_score <= 2)::INTEGER) AS low_share,
       count(review_comment_message) / count(*) AS commented_share
FROM fact_reviews
JOIN (SELECT DISTINCT order_id, category FROM sales_wide) USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY ALL
