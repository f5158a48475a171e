WITH cleaned AS (
    SELECT $clean(meta_key) AS name, order_item_id, meta_value FROM order_itemmeta
), per_line AS (
    SELECT name, order_item_id, count(*) AS n, count(meta_value) AS filled,
        max(length(meta_value)) AS longest, count(DISTINCT $clean(meta_value)) AS versions
    FROM cleaned
    GROUP BY name, order_item_id
)
SELECT name AS meta_key,
    (name IN (
        '_line_subtotal', '_line_subtotal_tax', '_line_tax', '_line_total',
        '_product_id', '_qty', '_variation_id'
    )) IS TRUE AS is_kept,
    sum(n)::BIGINT AS row_count, sum(n - filled)::BIGINT AS null_values, max(longest) AS longest_value,
    count(order_item_id) AS line_count, count(order_item_id) FILTER (versions > 1) AS overwritten_lines,
    coalesce(max(n) FILTER (order_item_id IS NOT NULL), 0) AS max_rows_per_line
FROM per_line
GROUP BY name
