-- The Bronze records of all exports, with every column that some query reads by name.
SELECT row_no, run_date, dataset, column_names,
    field_values[list_position(column_names, 'ID')] AS id,
    field_values[list_position(column_names, 'order_id')] AS order_id,
    field_values[list_position(column_names, 'order_id_x')] AS order_id_x,
    field_values[list_position(column_names, 'order_id_y')] AS order_id_y,
    field_values[list_position(column_names, 'order_item_id')] AS order_item_id,
    field_values[list_position(column_names, 'meta_key')] AS meta_key,
    field_values[list_position(column_names, 'meta_value')] AS meta_value,
    field_values[list_position(column_names, 'store_name')] AS store_name,
    field_values[list_position(column_names, 'staff_id')] AS staff_id,
    field_values[list_position(column_names, 'staff_name')] AS staff_name,
    field_values[list_position(column_names, 'num_items')] AS num_items,
    field_values[list_position(column_names, 'total_value')] AS total_value,
    field_values[list_position(column_names, 'fecha')] AS fecha,
    field_values[list_position(column_names, 'post_date')] AS post_date,
    field_values[list_position(column_names, 'post_type')] AS post_type,
    field_values[list_position(column_names, 'till_code')] AS till_code
FROM parsed_records
WHERE status = 'ingested' AND reason IS NULL
