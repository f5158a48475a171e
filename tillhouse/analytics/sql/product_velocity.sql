SELECT product_id, sum(quantity)::BIGINT AS units, min(order_date) AS first_sale_date,
    max(order_date) AS last_sale_date, units / (latest - first_sale_date + 1) AS units_per_day,
    coalesce(sum(quantity) FILTER (order_date >= latest - 29), 0)::BIGINT AS recent_units,
    (latest - last_sale_date)::INT AS days_since_last_sale
FROM (SELECT *, (SELECT max(order_date) FROM dim_order) AS latest FROM dated_product_lines)
WHERE quantity > 0
GROUP BY product_id, latest
