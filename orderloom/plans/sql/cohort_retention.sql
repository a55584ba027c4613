WITH sales AS (
    SELECT *, CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM ${customer_sales}
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month)
SELECT cohort_month,
       CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(gross_sales) AS DECIMAL(20, 2)) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
