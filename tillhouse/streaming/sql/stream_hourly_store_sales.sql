SELECT time_id, store_name, count(*) AS order_count, $total(num_items)::BIGINT AS item_count,
    $total(total_value)::DOUBLE AS revenue
FROM dim_order
GROUP BY 1, 2
