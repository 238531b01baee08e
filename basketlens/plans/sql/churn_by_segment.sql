-- Churn rate within each customer segment.
WITH l AS (SELECT DISTINCT * FROM order_lines),
sg AS (SELECT customer_id, v FROM (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS rn FROM (SELECT customer_id, segment AS v, count(*) AS n FROM l WHERE TRUE GROUP BY 1, 2)) WHERE rn = 1),
c AS (SELECT customer_id, max(order_date) AS last FROM l GROUP BY 1)
SELECT sg.v AS customer_segment, count(*) AS customers, count(*) FILTER (WHERE last < DATE '2024-01-01') AS churned,
  count(*) FILTER (WHERE last < DATE '2024-01-01') * 100.0 / count(*) AS churn_rate
FROM c JOIN sg USING (customer_id) GROUP BY 1
