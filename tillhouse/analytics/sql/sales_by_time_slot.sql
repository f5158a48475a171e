SELECT store_name, $hour_bucket(order_timestamp) AS order_hour_bucket, count(*) AS order_count,
    $total(total_value)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY store_name) AS order_share
FROM dim_order
GROUP BY 1, 2
