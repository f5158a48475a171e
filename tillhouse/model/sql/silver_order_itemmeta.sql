WITH parsed AS (
    SELECT *, $money(line_subtotal) AS subtotal, $money(line_subtotal_tax) AS subtotal_tax,
        $money(line_tax) AS tax, $money(line_total) AS total
    FROM chosen_meta_values
)
SELECT order_item_id, $amount(subtotal) AS line_subtotal, $amount(subtotal_tax) AS line_subtotal_tax,
    $amount(tax) AS line_tax, $amount(total) AS line_total, $integer(product_id) AS product_id,
    $integer(quantity) AS quantity, $integer(variation_id) AS variation_id
FROM parsed
