SELECT unnest([
    'fact_order_items → dim_order', 'fact_orders_time → dim_order', 'fact_staff_orders → dim_order',
    'fact_orders_time → dim_time', 'fact_staff_orders → dim_time', 'fact_staff_orders → dim_staff'
]) AS relationship
