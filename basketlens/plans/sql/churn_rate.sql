-- Percentage of customers whose last purchase is before the cutoff.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT customer_id, max(order_date) AS last FROM l GROUP BY 1)
SELECT count(*) AS customers, count(*) FILTER (WHERE last < DATE '2024-01-01') AS churned,
  count(*) FILTER (WHERE last < DATE '2024-01-01') * 100.0 / count(*) AS churn_rate FROM c
