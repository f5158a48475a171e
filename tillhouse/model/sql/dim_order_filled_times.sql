WITH posted AS (
    SELECT order_id, first(order_timestamp ORDER BY row_no) AS post_time
    FROM silver_posts
    WHERE order_timestamp IS NOT NULL
    GROUP BY order_id
), filled AS (
    SELECT *, coalesce(order_timestamp, post_time) AS ts
    FROM first_order_rows LEFT JOIN posted USING (order_id)
)
SELECT order_id, ts AS order_timestamp, ts::DATE AS order_date, $hour_key(ts) AS time_id, store_name,
    num_items, total_value::DOUBLE AS total_value,
    CASE
        WHEN filled.order_timestamp IS NOT NULL THEN 'assignment'
        WHEN post_time IS NOT NULL THEN 'post'
        ELSE 'none'
    END AS time_source
FROM filled
