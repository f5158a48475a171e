WITH arrivals AS (
    SELECT 'order_items' AS dataset, run_date, row_no FROM order_items
    UNION ALL SELECT 'order_itemmeta', run_date, row_no FROM order_itemmeta
    UNION ALL SELECT 'post_with_hours', run_date, row_no FROM post_with_hours
    UNION ALL SELECT 'orders_with_staff_assignment', run_date, row_no FROM orders_with_staff_assignment
), calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM arrivals
), nights AS (
    SELECT run_date,
        unnest(['order_items', 'order_itemmeta', 'post_with_hours', 'orders_with_staff_assignment']) AS dataset
    FROM calendar
), counted AS (
    SELECT dataset, run_date, count(row_no) AS row_count,
        avg(nullif(count(row_no), 0)) OVER (
            PARTITION BY dataset, isodow(run_date) ORDER BY run_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM nights LEFT JOIN arrivals USING (dataset, run_date)
    GROUP BY dataset, run_date
)
SELECT *,
    CASE
        WHEN row_count = 0 THEN 'missing'
        WHEN usual_rows >= 30 AND row_count < usual_rows / 2 THEN 'low'
        WHEN usual_rows >= 30 AND row_count > usual_rows * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM counted
