SELECT store_name,
    first_value(store_name) OVER (PARTITION BY $title(store_name) ORDER BY count(*) DESC, store_name)
        AS usual_name,
    count(*) AS order_count, $total(total_value)::DOUBLE AS revenue
FROM dim_order
GROUP BY store_name
QUALIFY store_name <> usual_name
