-- Net revenue retention of customers first seen in 2023.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT customer_id, min(order_date) AS first,
  coalesce(sum(sales) FILTER (WHERE year(order_date) = 2023), 0) AS s0,
  coalesce(sum(sales) FILTER (WHERE year(order_date) = 2024), 0) AS s1,
  count(*) FILTER (WHERE year(order_date) = 2024) AS n1 FROM l GROUP BY 1),
k AS (SELECT * FROM c WHERE year(first) = 2023)
SELECT count(*) AS new_customers, coalesce(CAST(sum(s0) AS DOUBLE), 0.0) AS revenue_y0,
  coalesce(CAST(sum(s0) FILTER (WHERE n1 = 0) AS DOUBLE), 0.0) AS revenue_lost, coalesce(CAST(sum(s1) AS DOUBLE), 0.0) AS revenue_y1,
  CASE WHEN coalesce(sum(s0), 0) = 0 THEN NULL ELSE
    (coalesce(CAST(sum(s1) AS DOUBLE), 0.0) - coalesce(CAST(sum(s0) FILTER (WHERE n1 = 0) AS DOUBLE), 0.0)) * 100.0 / CAST(sum(s0) AS DOUBLE) END AS ncrr
FROM k
