SELECT f.run_date, f.dataset, count(row_no) FILTER (reason IS NULL) AS accepted_rows,
    count(reason) AS rejected_rows,
    coalesce(sum(len(field_values) - list_count(field_values)) FILTER (reason IS NULL), 0)::BIGINT AS null_fields
FROM routed_files f LEFT JOIN parsed_records USING (file_id)
WHERE f.status = 'ingested'
GROUP BY 1, 2
