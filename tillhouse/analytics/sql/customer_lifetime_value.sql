WITH members AS (
    SELECT customer_id, segment, date_trunc('month', first_order_date)::DATE AS cohort_month
    FROM dim_customer
    WHERE order_count > 0
), cohort_months AS (
    SELECT segment, cohort_month, count(*) AS cohort_size,
        unnest(range(date_diff('month', cohort_month, (SELECT max(order_date) FROM purchases)) + 1))::INT
            AS month_no
    FROM members
    GROUP BY segment, cohort_month
), bought AS (
    SELECT *, date_diff('month', cohort_month, order_date) AS month_no
    FROM purchases JOIN members USING (customer_id)
), counted AS (
    SELECT c.segment, c.cohort_month, c.month_no, cohort_size, count(DISTINCT customer_id) AS active_customers,
        count(customer_id) AS order_count, $total(amount) AS revenue
    FROM cohort_months c
    LEFT JOIN bought b ON b.segment IS NOT DISTINCT FROM c.segment AND b.cohort_month = c.cohort_month
        AND b.month_no = c.month_no
    GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention,
    sum(revenue) OVER (PARTITION BY segment, cohort_month ORDER BY month_no) / cohort_size AS value_per_customer
FROM counted
