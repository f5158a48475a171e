WITH numbered AS (
    SELECT *, CASE WHEN order_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY run_date, order_id ORDER BY row_no) END AS copy_no
    FROM typed_assignments
)
SELECT run_date, count(*) AS input_rows, count(*) FILTER (order_id IS NULL) AS null_id_rows,
    count(*) FILTER (copy_no = 1) AS order_count, count(*) FILTER (copy_no > 1) AS repeated_rows,
    count(*) FILTER (copy_no = 1 AND fecha IS NULL) AS untimed_orders, untimed_orders = 0 AS passed
FROM numbered
GROUP BY run_date
