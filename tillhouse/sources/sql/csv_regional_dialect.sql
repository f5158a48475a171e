WITH decoded AS (
    SELECT row_no, file_id,
        string_split(regexp_replace(header_line, '^\x{FEFF}', ''), ';') AS names,
        list_aggregate(
            [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(record_bytes), '..')],
            'string_agg', ''
        ) AS record,
        regexp_extract_all(';' || record, ';("(?:[^"]|"")*"|[^;]*)', 1) AS fields,
        [CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END FOR f IN fields] AS texts,
        (SELECT tokens FROM null_tokens) AS tokens
    FROM export_records JOIN export_files USING (file_id)
    WHERE contains(header_line, ';') AND octet_length(record_bytes) > 0
), named AS (
    SELECT row_no, file_id,
        [CASE WHEN NOT list_contains(tokens, t) THEN t END FOR t IN texts] AS cells,
        cells[list_position(names, 'order_id')] AS order_id,
        cells[list_position(names, 'store_name')] AS store_name,
        cells[list_position(names, 'staff_name')] AS staff_name,
        cells[list_position(names, 'total_value')] AS total_value,
        cells[list_position(names, 'fecha')] AS fecha,
        cells[list_position(names, 'post_date')] AS post_date
    FROM decoded
    WHERE regexp_full_match(';' || record, '(;("([^"]|"")*"|[^";\r\n][^;\r\n]*)?)+')
        AND len(fields) <= len(names)
)
SELECT row_no, file_id, $integer(order_id) AS order_id, store_name, staff_name,
    $money(total_value)::DOUBLE AS total_value, $time(fecha) AS fecha, $time(post_date) AS post_date
FROM named
