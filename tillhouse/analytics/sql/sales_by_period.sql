SELECT grain, date_trunc(grain, order_date)::DATE AS period_start, count(*) AS order_count,
    $total(num_items)::BIGINT AS item_count, $total(total_value)::DOUBLE AS revenue
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM dim_order)
GROUP BY 1, 2
