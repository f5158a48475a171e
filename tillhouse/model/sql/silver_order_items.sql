WITH cut AS (
    SELECT *, [reverse(piece) FOR piece IN list_reverse(string_split(reverse(order_item_name), ' - '))] AS p,
        CASE WHEN len(p) > 3 THEN [array_to_string(p[:-3], ' - '), p[-2], p[-1]] ELSE p END AS pieces,
        pieces[1] AS name, pieces[2] AS color, pieces[3] AS size
    FROM order_items
)
SELECT row_no, order_item_id, order_id, $clean(name) AS order_item_name,
    $clean(color) AS order_item_color, $clean(size) AS order_item_size
FROM cut
