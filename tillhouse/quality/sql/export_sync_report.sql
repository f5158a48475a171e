WITH l AS (
    SELECT order_id, count(*) AS n FROM order_items GROUP BY order_id
), a AS (
    SELECT order_id, count(*) AS n, first(fecha ORDER BY row_no) AS ts
    FROM silver_staff_assignment GROUP BY order_id
), p AS (
    SELECT order_id, count(*) AS n, first(order_timestamp ORDER BY row_no) AS ts
    FROM silver_posts GROUP BY order_id
)
SELECT order_id, coalesce(l.n, 0) AS line_rows, coalesce(a.n, 0) AS assignment_rows,
    coalesce(p.n, 0) AS post_rows, date_diff('second', a.ts, p.ts) AS clock_gap_seconds,
    (least(line_rows, assignment_rows, post_rows) > 0 AND clock_gap_seconds = 0) IS TRUE AS in_sync
FROM l FULL JOIN a USING (order_id) FULL JOIN p USING (order_id)
WHERE order_id IS NOT NULL
