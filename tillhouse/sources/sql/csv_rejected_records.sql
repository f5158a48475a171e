SELECT row_no, run_date, dataset, reason, byte_count
FROM parsed_records
WHERE status = 'ingested' AND reason IS NOT NULL
