-- Orders per segment and their rounded share of all orders.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT segment, count(DISTINCT (order_id, customer_id)) AS orders,
  CAST(round_even(count(DISTINCT (order_id, customer_id)) * 100.0 / (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id FROM l)), 0) AS DOUBLE) AS percentage
FROM l GROUP BY 1
