WITH counts (rule_name, checked, violations) AS (
    SELECT 'item_unique', count(*), count(*) - count(DISTINCT [order_item_id]) FROM silver_order_items
    UNION ALL
    SELECT 'meta_amounts', count(*), count(*) FILTER (
        raw.line_total IS NOT NULL AND typed.line_total IS NULL
        OR raw.line_tax IS NOT NULL AND typed.line_tax IS NULL
        OR raw.line_subtotal IS NOT NULL AND typed.line_subtotal IS NULL
        OR raw.line_subtotal_tax IS NOT NULL AND typed.line_subtotal_tax IS NULL
    )
    FROM chosen_meta_values raw JOIN silver_order_itemmeta typed USING (order_item_id)
    UNION ALL
    SELECT unnest(['meta_quantity', 'meta_product']), count(*),
        unnest([count(*) FILTER (quantity < 1), count(*) - count(product_id)])
    FROM silver_order_itemmeta
    UNION ALL
    SELECT unnest(['assignment_order', 'assignment_staff', 'assignment_time', 'assignment_value', 'assignment_unique']),
        count(*),
        unnest([
            count(*) - count(order_id), count(*) - count(staff_id), count(*) - count(assignment_timestamp),
            count(*) FILTER (total_value < 0),
            count(*) - count(DISTINCT (order_id, staff_id, assignment_timestamp))
        ])
    FROM silver_staff_assignment
    UNION ALL
    SELECT unnest(['post_time', 'post_unique']), count(*),
        unnest([count(*) - count(order_timestamp), count(*) - count(DISTINCT [order_id])])
    FROM silver_posts
)
SELECT *, violations = 0 OR (rule_name = 'meta_product' AND violations * 2 < checked) AS passed
FROM counts
