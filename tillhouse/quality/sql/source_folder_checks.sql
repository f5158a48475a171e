WITH expected AS (
    SELECT DISTINCT run_date, unnest(
        ['order_items', 'order_itemmeta', 'post_with_hours', 'orders_with_staff_assignment']
    ) AS dataset
    FROM export_files
), dated AS (
    SELECT run_date, dataset, reason,
        CASE dataset WHEN 'post_with_hours' THEN 'post_date' WHEN 'orders_with_staff_assignment' THEN 'fecha' END
            AS date_column,
        reason IS NULL AND date_column IS NOT NULL AS is_checked,
        field_values[list_position(column_names, date_column)] AS text,
        $time(text)::DATE AS stated
    FROM parsed_records
    WHERE status = 'ingested'
)
SELECT run_date, dataset, count(file_id) > 0 AS present,
    count(*) FILTER (reason = 'encoding') AS bad_encoding,
    count(*) FILTER (is_checked AND stated IS NULL) AS invalid_dates,
    count(*) FILTER (is_checked AND stated NOT BETWEEN run_date - 365 AND run_date) AS dates_out_of_range,
    present AND bad_encoding + invalid_dates + dates_out_of_range = 0 AS passed
FROM expected
LEFT JOIN (SELECT * FROM routed_files WHERE status = 'ingested') USING (run_date, dataset)
LEFT JOIN dated USING (run_date, dataset)
GROUP BY run_date, dataset
