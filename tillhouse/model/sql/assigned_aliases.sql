SELECT row_no, order_id, staff_id AS assigned_staff_id, $title(staff_name) AS assigned_staff_name,
    $title(store_name) AS assigned_store_name
FROM silver_staff_assignment
