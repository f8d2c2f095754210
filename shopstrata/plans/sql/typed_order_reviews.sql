SELECT review_id, order_id, as_int(review_score) AS review_score,
       review_comment_title, review_comment_message,
       as_time(review_creation_date) AS review_creation_date,
       as_time(review_answer_timestamp) AS review_answer_timestamp
FROM raw_order_reviews
