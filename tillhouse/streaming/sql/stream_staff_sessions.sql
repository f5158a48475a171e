WITH taken AS (
    SELECT DISTINCT staff_id, order_id, assignment_timestamp AS ts
    FROM silver_staff_assignment
    WHERE staff_id IS NOT NULL AND order_id IS NOT NULL AND assignment_timestamp IS NOT NULL
), gaps AS (
    SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY staff_id ORDER BY ts), ts) AS gap FROM taken
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 7200) OVER (PARTITION BY staff_id ORDER BY ts) AS session_no FROM gaps
)
SELECT staff_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS assignment_count
FROM numbered
GROUP BY staff_id, session_no
