-- Segment label from the recency tile alone.
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT customer_id, date_diff('day', DATE '2025-01-31', max(order_date)) AS signed_days,
  count(DISTINCT order_id) AS orders, sum(sales) AS revenue FROM l GROUP BY 1),
t AS (SELECT *, CAST(ntile(5) OVER (ORDER BY signed_days, customer_id) AS INTEGER) AS recency_tile,
  CAST(ntile(5) OVER (ORDER BY orders, customer_id) AS INTEGER) AS frequency_tile,
  CAST(ntile(5) OVER (ORDER BY revenue, customer_id) AS INTEGER) AS revenue_tile FROM m)
SELECT customer_id, recency_tile,
  CASE recency_tile WHEN 5 THEN 'Champions' WHEN 4 THEN 'Loyal Customers' WHEN 3 THEN 'Potential Loyalists'
    WHEN 2 THEN 'Recent Customers' WHEN 1 THEN 'Promising' END AS segment FROM t
