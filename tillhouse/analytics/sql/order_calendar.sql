-- Every date from the earliest to the latest order.
SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
FROM dim_order
