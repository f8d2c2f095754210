SELECT DISTINCT ON (review_id) *
FROM typed_order_reviews
WHERE regexp_full_match(review_id, '[0-9a-f]{32}')
ORDER BY ALL NULLS LAST
