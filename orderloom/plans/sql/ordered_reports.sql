SELECT report, position, order_id, order_date, store_name, product_name, brand, category, weight,
       CAST(revenue AS DECIMAL(20, 2)) AS revenue
FROM (
    SELECT 'orders_enriched' AS report, order_id, order_date, store_name, gross_sales AS revenue,
           row_number() OVER (ORDER BY order_date DESC NULLS FIRST, order_id) AS position
    FROM ${orders_enriched}
    UNION ALL BY NAME
    SELECT 'daily_summary' AS report, order_date, store_name, gross_revenue AS revenue,
           row_number() OVER (ORDER BY order_date DESC NULLS FIRST, store_name NULLS LAST) AS position
    FROM ${daily_summary}
    UNION ALL BY NAME
    SELECT 'product_sales' AS report, product_name, brand, category, weight, total_revenue AS revenue,
           row_number() OVER (
               ORDER BY total_revenue DESC NULLS FIRST, product_name NULLS LAST, brand NULLS LAST,
                        category NULLS LAST, weight NULLS LAST
           ) AS position
    FROM ${product_sales}
)
