SELECT term, count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_count,
       avg(review_score) AS mean_score
FROM (
    SELECT DISTINCT review_id, review_score,
           unnest(regexp_split_to_array(normalized(review_comment_message), '\P{L}+')) AS term
    FROM fact_reviews
    WHERE review_score BETWEEN 1 AND 5
)
WHERE length(term) >= 3
GROUP BY ALL
HAVING count(*) >= 5
