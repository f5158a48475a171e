WITH amounts AS (
    SELECT 'total_value' AS field_name, total_value AS text FROM orders_with_staff_assignment
    UNION ALL
    SELECT $clean(meta_key) AS name, meta_value
    FROM order_itemmeta
    WHERE name IN ('_line_subtotal', '_line_subtotal_tax', '_line_tax', '_line_total')
), classed AS (
    SELECT *, $money(text) AS parsed,
        CASE
            WHEN text IS NULL THEN 'missing'
            WHEN parsed IS NULL THEN 'unparsable'
            WHEN regexp_full_match($clean(text), '[+-]?[0-9]+\.[0-9][0-9]?') THEN 'dot_decimal'
            ELSE 'regular'
        END AS value_form,
        CASE WHEN value_form = 'dot_decimal' THEN parsed - $clean(text)::DECIMAL(24, 4) END AS excess
    FROM amounts
)
SELECT field_name, value_form, count(*) AS row_count, $total(parsed)::DOUBLE AS parsed_sum,
    $total(excess)::DOUBLE AS overstated_by
FROM classed
GROUP BY field_name, value_form
