SELECT run_id,
       count(*) - count(error) AS orders,
       count(error) AS errors,
       count(error) / count(*) AS error_share,
       count(error) > (count(*) - count(error)) / 2 AS failed
FROM (SELECT DISTINCT * FROM order_sightings)
GROUP BY run_id
