WITH decoded AS (
    SELECT row_no, file_id, run_date, dataset, status, column_names,
        octet_length(record_bytes) AS byte_count,
        try(decode(record_bytes)) AS record,
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields,
        [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN fields] AS texts,
        (SELECT tokens FROM null_tokens) AS tokens
    FROM export_records JOIN routed_files USING (file_id)
)
SELECT row_no, file_id, run_date, dataset, status, column_names, byte_count,
    list_resize([CASE WHEN NOT list_contains(tokens, t) THEN t END FOR t IN texts], len(column_names))
        AS field_values,
    CASE
        WHEN byte_count = 0 THEN 'blank'
        WHEN record IS NULL THEN 'encoding'
        WHEN NOT regexp_full_match(',' || record, '(,("([^"]|"")*"|[^",\r\n][^,\r\n]*)?)+')
            THEN 'quoting'
        WHEN len(fields) > len(column_names) THEN 'surplus_fields'
    END AS reason
FROM decoded
