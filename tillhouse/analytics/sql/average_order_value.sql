WITH dated AS (
    SELECT total_value, date_trunc('year', order_date)::DATE AS year_start,
        date_trunc('month', order_date)::DATE AS month_start
    FROM dim_order
)
SELECT CASE WHEN month_start IS NOT NULL THEN 'month' WHEN year_start IS NOT NULL THEN 'year' ELSE 'all' END
        AS grain,
    coalesce(month_start, year_start) AS period_start, count(*) AS order_count,
    count(total_value) AS valued_orders, $total(total_value)::DOUBLE AS revenue,
    avg(total_value) AS average_value
FROM dated
GROUP BY ROLLUP (year_start, month_start)
