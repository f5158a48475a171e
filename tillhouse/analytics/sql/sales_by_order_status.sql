WITH latest AS (
    SELECT order_id, last(post_status ORDER BY row_no) AS post_status FROM silver_posts GROUP BY order_id
), monthly AS (
    SELECT date_trunc('month', order_date)::DATE AS month_start, post_status, count(*) AS order_count,
        $total(total_value)::DOUBLE AS revenue
    FROM dim_order LEFT JOIN latest USING (order_id)
    GROUP BY 1, 2
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY month_start) AS order_share FROM monthly
