-- Equal-count RFM tiles over all customers, ties by customer id.
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT customer_id, date_diff('day', DATE '2025-01-31', max(order_date)) AS signed_days,
  count(DISTINCT order_id) AS orders, sum(sales) AS revenue FROM l GROUP BY 1),
t AS (SELECT *, CAST(ntile(5) OVER (ORDER BY signed_days, customer_id) AS INTEGER) AS recency_tile,
  CAST(ntile(5) OVER (ORDER BY orders, customer_id) AS INTEGER) AS frequency_tile,
  CAST(ntile(5) OVER (ORDER BY revenue, customer_id) AS INTEGER) AS revenue_tile FROM m)
SELECT customer_id, signed_days, orders, CAST(revenue AS DOUBLE) AS revenue, recency_tile, frequency_tile, revenue_tile,
  CAST(recency_tile * 100 + frequency_tile * 10 + revenue_tile AS INTEGER) AS rfm_code FROM t
