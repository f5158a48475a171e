WITH listed AS (
    SELECT c_custkey AS customer_id, c_name AS customer_name, c_mktsegment AS segment
    FROM customer
    WHERE c_custkey IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY c_name NULLS FIRST, segment NULLS FIRST) = 1
), aged AS (
    SELECT *, max(order_date) OVER () - order_date AS age,
        nullif(order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), 0) AS gap
    FROM purchases
)
SELECT customer_id, customer_name, segment, count(amount) AS order_count, $total(amount) AS lifetime_value,
    coalesce(sum(amount) FILTER (age < 90), 0) AS recent_value,
    coalesce(sum(amount) FILTER (age BETWEEN 90 AND 179), 0) AS previous_value,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    max(gap)::INT AS longest_gap_days, coalesce(min(age) > max(gap), false) AS at_risk
FROM listed FULL JOIN aged USING (customer_id)
GROUP BY ALL
