SELECT DISTINCT order_id, order_timestamp, $hour_key(order_timestamp) AS time_id
FROM silver_posts
