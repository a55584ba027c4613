WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets
    FROM (SELECT DISTINCT order_id, product_name FROM order_lines)
    WHERE order_id IS NOT NULL AND product_name IS NOT NULL
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) / a.baskets AS confidence_ab,
       count(*) / b.baskets AS confidence_ba,
       count(*) / a.baskets * (SELECT count(DISTINCT order_id) FROM members) / b.baskets AS lift
FROM members a
JOIN members b ON b.order_id = a.order_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets
HAVING count(*) >= 2
