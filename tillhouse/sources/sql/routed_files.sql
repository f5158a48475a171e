WITH named AS (
    SELECT *,
        regexp_replace(header_line, '^\x{FEFF}', '') AS header,
        CASE
            WHEN regexp_full_match(',' || header, '(,("([^"]|"")*"|[^",\r\n][^,\r\n]*)?)+') THEN [
                CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(',' || header, ',("(?:[^"]|"")*"|[^,]*)', 1)
            ]
            ELSE string_split(header, ',')
        END AS column_names,
        CASE
            WHEN NOT ends_with(file_name, '.csv') THEN NULL
            WHEN contains(lower(file_name), 'order_items') THEN 'order_items'
            WHEN contains(lower(file_name), 'order_itemmeta') THEN 'order_itemmeta'
            WHEN regexp_matches(lower(file_name), 'posts?_with_hours') THEN 'post_with_hours'
            WHEN regexp_matches(lower(file_name), 'orders?_with_staff_assignment')
                THEN 'orders_with_staff_assignment'
        END AS dataset
    FROM export_files
)
SELECT *,
    CASE
        WHEN NOT ends_with(file_name, '.csv') THEN 'not_csv'
        WHEN dataset IS NULL THEN 'unknown'
        WHEN file_name < max(file_name) OVER (PARTITION BY run_date, dataset) THEN 'superseded'
        WHEN header_line IS NULL THEN 'empty'
        ELSE 'ingested'
    END AS status
FROM named
