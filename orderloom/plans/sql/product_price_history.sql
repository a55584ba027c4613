WITH days AS (
    SELECT product_name, order_date, unit_price
    FROM ${items_with_order_date}
    WHERE product_name IS NOT NULL AND order_date IS NOT NULL AND unit_price > 0
    GROUP BY product_name, order_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_name, order_date ORDER BY count(*) DESC, unit_price DESC) = 1
),
stretches AS (
    SELECT *,
           row_number() OVER (PARTITION BY product_name ORDER BY order_date)
           - row_number() OVER (PARTITION BY product_name, unit_price ORDER BY order_date) AS stretch
    FROM days
)
SELECT product_name, min(order_date) AS first_day, max(order_date) AS last_day, unit_price,
       CAST(count(*) AS INTEGER) AS selling_days,
       lag(unit_price) OVER (PARTITION BY product_name ORDER BY min(order_date)) AS previous_price
FROM stretches
GROUP BY product_name, unit_price, stretch
