WITH counts (rule_name, checked, violations) AS (
    SELECT unnest(['order_unique', 'order_time', 'order_time_key', 'order_item_count', 'order_value']),
        count(*),
        unnest([
            count(*) - count(DISTINCT [order_id]), count(*) - count(order_timestamp),
            count(*) FILTER (time_id IS DISTINCT FROM $hour_key(order_timestamp)),
            count(*) FILTER (num_items < 0), count(*) FILTER (total_value < 0)
        ])
    FROM first_order_rows
    UNION ALL
    SELECT unnest(['staff_unique', 'staff_named', 'staff_dates']), count(*),
        unnest([
            count(*) - count(DISTINCT [staff_id]), count(*) FILTER (coalesce(staff_name_clean, '') = ''),
            count(*) FILTER (first_seen_date IS NULL OR first_seen_date > last_seen_date)
        ])
    FROM dim_staff
    UNION ALL
    SELECT unnest(['time_unique', 'time_fields']), count(*),
        unnest([
            count(*) - count(DISTINCT [time_id]),
            count(*) FILTER (
                ts IS NULL OR order_month NOT BETWEEN 1 AND 12 OR order_hour NOT BETWEEN 0 AND 23
                OR time_id IS DISTINCT FROM $hour_key(ts)
            )
        ])
    FROM dim_time
)
SELECT *, violations = 0 AS passed FROM counts
