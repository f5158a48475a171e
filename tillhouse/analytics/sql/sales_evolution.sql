SELECT order_date, order_count, d.revenue::DOUBLE AS revenue,
    (d.revenue - lag(d.revenue) OVER by_date)::DOUBLE AS revenue_change,
    (d.revenue - lag(d.revenue) OVER by_date)::DOUBLE / nullif(lag(d.revenue) OVER by_date, 0) AS change_ratio,
    (avg(d.revenue) OVER (by_date ROWS 6 PRECEDING))::DOUBLE AS moving_average,
    (sum(d.revenue) OVER by_date)::DOUBLE AS running_total
FROM daily_totals d
WINDOW by_date AS (ORDER BY order_date)
