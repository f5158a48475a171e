WITH counts (rule_name, checked, violations) AS (
    SELECT unnest(['line_unique', 'line_quantity', 'line_amounts', 'line_unit_price', 'line_taxed_total']),
        count(*),
        unnest([
            count(*) - count(DISTINCT (order_id, order_item_id)),
            count(*) FILTER (quantity < 1),
            count(*) FILTER (line_total < 0 OR line_tax < 0 OR line_subtotal < 0 OR line_subtotal_tax < 0),
            count(unit_price) FILTER (quantity < 1),
            count(*) FILTER (line_tax IS NULL AND total_with_tax IS DISTINCT FROM line_total)
        ])
    FROM fact_order_items
    UNION ALL
    SELECT unnest(['staff_order_unique', 'staff_order_time', 'staff_order_value', 'staff_order_items']),
        count(*),
        unnest([
            count(*) - count(DISTINCT (order_id, staff_id)), count(*) - count(assignment_timestamp),
            count(*) FILTER (total_value < 0), count(*) FILTER (num_items < 1)
        ])
    FROM fact_staff_orders
    UNION ALL
    SELECT unnest(['order_time_unique', 'order_time_valid']), count(*),
        unnest([count(*) - count(DISTINCT [order_id]), count(*) - count(order_timestamp)])
    FROM fact_orders_time
)
SELECT *, violations = 0 AS passed FROM counts
