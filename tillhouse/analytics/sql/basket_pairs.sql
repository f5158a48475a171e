SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
    a.product_baskets AS baskets_a, b.product_baskets AS baskets_b, pair_baskets / a.all_baskets AS support,
    pair_baskets / baskets_a AS confidence_a_to_b, pair_baskets / baskets_b AS confidence_b_to_a,
    pair_baskets * a.all_baskets / (baskets_a * baskets_b) AS lift
FROM basket_members a JOIN basket_members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.product_baskets, b.product_baskets, a.all_baskets
HAVING count(*) >= 2
