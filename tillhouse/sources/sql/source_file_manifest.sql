SELECT file_id, run_date, file_name, dataset, status,
    count(row_no) AS record_count,
    coalesce(sum(octet_length(record_bytes)), 0)::BIGINT AS byte_count
FROM routed_files LEFT JOIN export_records USING (file_id)
GROUP BY ALL
