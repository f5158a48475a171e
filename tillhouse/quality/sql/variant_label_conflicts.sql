WITH stated AS (
    SELECT order_item_id, $clean(meta_key) AS name, $clean(meta_value) AS from_metadata
    FROM order_itemmeta
    WHERE name IN ('pa_color', 'pa_talla') AND meta_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id, name ORDER BY row_no DESC) = 1
), readings AS (
    SELECT order_item_id, if(name = 'pa_color', 'order_item_color', 'order_item_size') AS label,
        if(name = 'pa_color', order_item_color, order_item_size) AS from_name, from_metadata
    FROM distinct_lines JOIN stated USING (order_item_id)
)
SELECT label, from_name, from_metadata, count(*) AS line_count, min(order_item_id) AS first_order_item_id
FROM readings
WHERE from_metadata <> '' AND lower(from_name) IS DISTINCT FROM lower(from_metadata)
GROUP BY label, from_name, from_metadata
