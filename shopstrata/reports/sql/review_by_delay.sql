WITH banded AS (
    SELECT CASE WHEN delay_days <= 0 THEN 'on_time' WHEN delay_days BETWEEN 1 AND 3 THEN 'late_1_3'
                WHEN delay_days BETWEEN 4 AND 7 THEN 'late_4_7' WHEN delay_days > 7 THEN 'late_8_plus'
                ELSE 'unknown' END AS delay_band,
           r.review_score
    FROM fact_reviews r
    JOIN order_summary USING (order_id)
    WHERE r.review_score BETWEEN 1 AND 5
)
SELECT DISTINCT delay_band, review_score,
       count(*) OVER (PARTITION BY delay_band, review_score) AS review_count,
       review_count / count(*) OVER (PARTITION BY delay_band) AS band_share,
       avg(review_score) OVER (PARTITION BY delay_band) AS band_mean_score
FROM banded
