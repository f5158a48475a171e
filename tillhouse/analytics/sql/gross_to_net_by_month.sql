WITH parts AS (
    SELECT store_name, date_trunc('month', order_date)::DATE AS month_start, line_total, line_tax,
        CASE WHEN quantity > 0 THEN line_total END AS sold,
        CASE WHEN quantity > 0 THEN line_subtotal - line_total END AS discount,
        CASE WHEN quantity < 0 THEN -line_total END AS refund,
        CASE WHEN coalesce(quantity, 0) = 0 THEN line_total END AS adjustment
    FROM distinct_lines JOIN dim_order USING (order_id)
)
SELECT store_name, month_start, ($total(sold) + $total(discount))::DOUBLE AS gross_sales,
    $total(discount)::DOUBLE AS discounts, $total(refund)::DOUBLE AS returned,
    $total(adjustment)::DOUBLE AS adjustments, $total(line_total)::DOUBLE AS net_revenue,
    $total(line_tax)::DOUBLE AS tax
FROM parts
GROUP BY store_name, month_start
