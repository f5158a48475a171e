SELECT (isodow(order_date) - 1)::INT AS order_weekday, dayname(order_date) AS order_weekday_name,
    count(*) AS day_count, sum(d.order_count)::BIGINT AS order_count, sum(d.revenue)::DOUBLE AS revenue,
    avg(d.order_count) AS mean_daily_orders, avg(d.revenue)::DOUBLE AS mean_daily_revenue
FROM daily_totals d
GROUP BY 1, 2
