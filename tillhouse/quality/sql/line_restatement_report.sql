WITH stated AS (
    SELECT order_item_id, run_date, coalesce($money(meta_value), 0) AS amount
    FROM order_itemmeta
    WHERE $clean(meta_key) = '_line_total' AND order_item_id IS NOT NULL AND meta_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id, run_date ORDER BY row_no DESC) = 1
), changes AS (
    SELECT later.run_date, earlier.run_date AS restated_export, later.amount - earlier.amount AS change
    FROM stated AS later
    ASOF JOIN stated AS earlier ON later.order_item_id = earlier.order_item_id
        AND later.run_date > earlier.run_date
)
SELECT run_date, count(*) AS restated_lines, sum(greatest(change, 0))::DOUBLE AS raised_by,
    sum(greatest(-change, 0))::DOUBLE AS lowered_by, min(restated_export) AS oldest_restated_export
FROM changes
WHERE change <> 0
GROUP BY run_date
