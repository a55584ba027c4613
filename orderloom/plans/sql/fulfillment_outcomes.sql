WITH reasoned AS (
    SELECT *,
           count(reason) OVER (PARTITION BY store_name, order_type, fulfillment_status, dispatch_status, reason) AS uses
    FROM (
        SELECT *, coalesce(nullif(dispatch_status_reason, ''), nullif(fulfillment_status_reason, '')) AS reason
        FROM order_facts
    )
)
SELECT store_name, order_type, fulfillment_status, dispatch_status,
       count(*) AS order_count,
       CAST(sum(gross_sales) AS DECIMAL(20, 2)) AS gross_sales,
       count(*) / sum(count(*)) OVER (PARTITION BY store_name, order_type) AS order_share,
       first(reason ORDER BY uses DESC, reason) AS top_reason
FROM reasoned
GROUP BY store_name, order_type, fulfillment_status, dispatch_status
