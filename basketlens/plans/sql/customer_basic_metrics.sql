-- Per-customer revenue, profit, orders, averages, first/last order and days since the last order.
WITH l AS (SELECT DISTINCT * FROM order_lines),
nm AS (SELECT customer_id, v FROM (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS rn FROM (SELECT customer_id, trim(customer_name) AS v, count(*) AS n FROM l WHERE customer_name IS NOT NULL GROUP BY 1, 2)) WHERE rn = 1),
sg AS (SELECT customer_id, v FROM (SELECT customer_id, v, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, v) AS rn FROM (SELECT customer_id, segment AS v, count(*) AS n FROM l WHERE TRUE GROUP BY 1, 2)) WHERE rn = 1),
a AS (
  SELECT customer_id, sum(sales) AS rev, sum(profit) AS prof, sum(quantity) AS units,
         count(DISTINCT order_id) AS orders, count(DISTINCT product_name) AS names,
         min(order_date) AS d0, max(order_date) AS d1
  FROM l GROUP BY customer_id
)
SELECT a.customer_id, nm.v AS customer_name, sg.v AS customer_segment,
  CAST(rev AS DOUBLE) AS total_revenue, CAST(prof AS DOUBLE) AS total_profit, orders AS total_transactions,
  CAST(rev AS DOUBLE) / orders AS average_order_value, CAST(prof AS DOUBLE) / orders AS average_order_profit,
  CAST(names AS DOUBLE) / orders AS average_products_purchased_per_order,
  CASE WHEN units = 0 THEN NULL ELSE CAST(rev AS DOUBLE) / units END AS average_revenue_per_product,
  CASE WHEN units = 0 THEN NULL ELSE CAST(prof AS DOUBLE) / units END AS average_profit_per_product,
  d0 AS date_first_transaction, d1 AS date_last_transaction,
  date_diff('day', d1, DATE '2025-01-31') AS days_last_transaction
FROM a LEFT JOIN nm USING (customer_id) LEFT JOIN sg USING (customer_id)
