SELECT order_date, store_name,
       count(*) AS total_orders,
       CAST(sum(gross_sales) AS DECIMAL(20, 2)) AS gross_revenue,
       CAST(sum(order_items_total) AS DECIMAL(20, 2)) AS items_revenue,
       CAST(sum(excise_tax + sales_tax) AS DECIMAL(20, 2)) AS total_tax,
       CAST(sum(discount_total) AS DECIMAL(20, 2)) AS total_discounts,
       CAST(sum(gross_sales) AS DOUBLE) / count(gross_sales) AS avg_order_value
FROM order_facts
WHERE status = 'Complete'
GROUP BY order_date, store_name
