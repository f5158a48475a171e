SELECT relationship, key_value AS missing_key, order_id, order_item_id, staff_id, event_time
FROM foreign_key_uses
WHERE is_orphan
