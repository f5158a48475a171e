-- The twenty objects of every date's run, with a null row_count where the run did not get there.
WITH items AS (
    SELECT run_date, $integer(order_item_id) AS order_item_id, $integer(order_id) AS order_id
    FROM named_fields
    WHERE dataset = 'order_items'
), chosen AS (
    SELECT run_date, $integer(f.order_item_id) AS line_id,
        arg_max(meta_value, row_no) FILTER ($clean(meta_key) = '_line_total') AS text
    FROM named_fields f
    WHERE dataset = 'order_itemmeta' AND line_id IS NOT NULL AND meta_value IS NOT NULL
        AND $clean(meta_key) IN (
            '_line_subtotal', '_line_subtotal_tax', '_line_tax', '_line_total',
            '_product_id', '_qty', '_variation_id'
        )
    GROUP BY 1, 2
), meta AS (
    SELECT run_date, line_id AS order_item_id, $money(text) AS line_total FROM chosen
), assigned AS (
    SELECT *, $hour_key(assignment_timestamp) AS time_id FROM assignments_with_schema_drift
), posted AS (
    SELECT run_date, $integer(id) AS order_id, $time(post_date) AS ts, $hour_key(ts) AS time_id
    FROM named_fields
    WHERE dataset = 'post_with_hours' AND post_type = 'shop_order'
), bridge AS (
    SELECT DISTINCT * FROM posted
), known_hours AS (
    SELECT run_date, time_id FROM posted WHERE time_id IS NOT NULL
    UNION SELECT run_date, time_id FROM assigned WHERE time_id IS NOT NULL
), people AS (
    SELECT DISTINCT run_date, staff_id FROM assigned WHERE staff_id IS NOT NULL
), counted (run_date, object_name, amount) AS (
    SELECT run_date, dataset, NULL::DECIMAL(24, 4) FROM bronze_records
    UNION ALL SELECT run_date, 'silver_order_items', NULL FROM items
    UNION ALL SELECT run_date, 'silver_order_itemmeta', line_total FROM meta
    UNION ALL SELECT run_date, 'silver_staff_assignment', total_value FROM assigned
    UNION ALL SELECT run_date, 'silver_posts', NULL FROM posted
    UNION ALL SELECT run_date, 'dim_order', total_value FROM snapshot_orders
    UNION ALL SELECT run_date, 'dim_time', NULL FROM known_hours
    UNION ALL SELECT run_date, 'dim_staff', NULL FROM people
    UNION ALL SELECT run_date, 'fact_order_items', line_total
        FROM items LEFT JOIN meta USING (run_date, order_item_id)
    UNION ALL SELECT run_date, 'fact_orders_time', NULL FROM bridge
    UNION ALL SELECT run_date, 'fact_staff_orders', total_value FROM assigned
    UNION ALL SELECT run_date, 'fact_order_items → dim_order', NULL
        FROM items ANTI JOIN snapshot_orders USING (run_date, order_id)
    UNION ALL SELECT run_date, 'fact_orders_time → dim_order', NULL
        FROM bridge ANTI JOIN snapshot_orders USING (run_date, order_id)
    UNION ALL SELECT run_date, 'fact_staff_orders → dim_order', NULL
        FROM assigned ANTI JOIN snapshot_orders USING (run_date, order_id)
    UNION ALL SELECT run_date, 'fact_orders_time → dim_time', NULL
        FROM bridge ANTI JOIN known_hours USING (run_date, time_id)
    UNION ALL SELECT run_date, 'fact_staff_orders → dim_time', NULL
        FROM assigned ANTI JOIN known_hours USING (run_date, time_id)
    UNION ALL SELECT run_date, 'fact_staff_orders → dim_staff', NULL
        FROM assigned ANTI JOIN people USING (run_date, staff_id)
), names (layer, object_name) AS (
    SELECT 'bronze', unnest(['order_items', 'order_itemmeta', 'post_with_hours', 'orders_with_staff_assignment'])
    UNION ALL
    SELECT 'silver', unnest(['silver_order_items', 'silver_order_itemmeta', 'silver_staff_assignment', 'silver_posts'])
    UNION ALL
    SELECT 'gold', unnest(['dim_order', 'dim_time', 'dim_staff', 'fact_order_items', 'fact_orders_time', 'fact_staff_orders'])
    UNION ALL
    SELECT 'audit', relationship FROM relationships
), expected AS (
    SELECT run_date, status, layer, object_name,
        CASE layer
            WHEN 'bronze' THEN EXISTS (
                SELECT 1 FROM routed_files f
                WHERE f.run_date = runs.run_date AND dataset = object_name AND f.status = 'ingested'
            )
            WHEN 'silver' THEN status <> 'missing_source'
            ELSE status = 'published'
        END AS written
    FROM (SELECT *, unnest((SELECT list(names) FROM names), recursive := true) FROM run_statuses) runs
)
SELECT run_date, status, layer, object_name, CASE WHEN written THEN count(counted.run_date) END AS row_count,
    CASE WHEN written AND object_name IN (
        'silver_order_itemmeta', 'silver_staff_assignment', 'dim_order', 'fact_order_items', 'fact_staff_orders'
    ) THEN $total(counted.amount)::DOUBLE END AS amount
FROM expected LEFT JOIN counted USING (run_date, object_name)
GROUP BY run_date, status, layer, object_name, written
