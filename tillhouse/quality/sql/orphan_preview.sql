SELECT relationship,
    (row_number() OVER (
        PARTITION BY relationship ORDER BY order_id, order_item_id, staff_id, event_time
    ))::INT AS preview_no,
    missing_key, order_id, order_item_id, staff_id, event_time
FROM orphan_fact_rows
QUALIFY preview_no <= 20
