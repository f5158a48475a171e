WITH journeys AS (
    SELECT first(staff_id ORDER BY row_no) AS from_staff_id, last(staff_id ORDER BY row_no) AS to_staff_id,
        date_diff(
            'second', first(assignment_timestamp ORDER BY row_no), last(assignment_timestamp ORDER BY row_no)
        ) AS seconds
    FROM silver_staff_assignment
    WHERE order_id IS NOT NULL AND staff_id IS NOT NULL
    GROUP BY order_id
)
SELECT from_staff_id, to_staff_id, count(*) AS order_count,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds
FROM journeys
WHERE from_staff_id <> to_staff_id
GROUP BY from_staff_id, to_staff_id
