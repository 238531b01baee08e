-- Net customer revenue retention 2023 to 2024 over customers buying in both years.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT customer_id, sum(sales) FILTER (WHERE year(order_date) = 2023) AS s0, sum(sales) FILTER (WHERE year(order_date) = 2024) AS s1 FROM l GROUP BY 1),
k AS (SELECT * FROM c WHERE s0 > 0 AND s1 > 0)
SELECT coalesce(CAST(sum(s0) AS DOUBLE), 0.0) AS revenue_y0, 0.0 AS revenue_lost, coalesce(CAST(sum(s1) AS DOUBLE), 0.0) AS revenue_y1,
  CAST(sum(s1) AS DOUBLE) * 100.0 / CAST(sum(s0) AS DOUBLE) AS ncrr FROM k
