SELECT DISTINCT p.order_id, order_timestamp, staff_id, assignment_timestamp,
    date_diff('second', order_timestamp, assignment_timestamp) AS delay_seconds
FROM silver_posts p
LEFT JOIN (SELECT * FROM silver_staff_assignment WHERE staff_id IS NOT NULL) a
    ON a.order_id = p.order_id
    AND assignment_timestamp BETWEEN order_timestamp AND order_timestamp + INTERVAL 3600 SECOND
WHERE p.order_id IS NOT NULL AND order_timestamp IS NOT NULL
