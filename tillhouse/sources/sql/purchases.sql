SELECT o_custkey AS customer_id, o_orderdate::DATE AS order_date,
    CASE WHEN isfinite(o_totalprice) THEN o_totalprice ELSE 0 END AS amount
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
