SELECT row_no, post_date, $clean(post_title) AS post_title, $clean(post_status) AS post_status,
    id AS order_id, $time(post_date) AS order_timestamp
FROM post_with_hours
WHERE post_type = 'shop_order'
