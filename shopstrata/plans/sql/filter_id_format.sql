SELECT * FROM raw_order_reviews WHERE regexp_full_match(review_id, '[0-9a-f]{32}')
