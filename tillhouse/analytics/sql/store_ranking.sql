SELECT store_name, count(*) AS order_count, $total(num_items)::BIGINT AS item_count,
    $total(total_value)::DOUBLE AS revenue,
    $total(total_value)::DOUBLE / nullif(sum($total(total_value)) OVER (), 0) AS revenue_share,
    row_number() OVER (ORDER BY $total(total_value) DESC, store_name NULLS LAST) AS revenue_rank
FROM dim_order
GROUP BY store_name
