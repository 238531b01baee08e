-- Every customer's months up to the last one of the table, each figure looked up in the lines.
WITH l AS (SELECT *, date_trunc('month', order_date)::DATE AS m FROM (SELECT DISTINCT * FROM order_lines) WHERE order_date IS NOT NULL),
a AS (SELECT customer_id, m, count(DISTINCT order_id) AS orders, sum(coalesce(sales, 0)) AS sales, sum(coalesce(profit, 0)) AS profit, max(order_date) AS last FROM l GROUP BY 1, 2),
c AS (SELECT customer_id, min(m) AS first FROM a GROUP BY 1),
g AS (SELECT customer_id, unnest(generate_series(first::TIMESTAMP, (SELECT max(m) FROM a)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS month FROM c),
w AS (
  SELECT g.customer_id, g.month, sum(a.sales) AS sales_12m FROM g
  JOIN a ON a.customer_id IS NOT DISTINCT FROM g.customer_id AND a.m <= g.month AND a.m > g.month - INTERVAL 12 MONTH GROUP BY 1, 2),
d AS (
  SELECT g.customer_id, g.month, max(a.last) AS last FROM g
  JOIN a ON a.customer_id IS NOT DISTINCT FROM g.customer_id AND a.m <= g.month GROUP BY 1, 2)
SELECT g.customer_id, g.month, coalesce(a.orders, 0) AS orders, coalesce(a.sales, 0) AS sales, coalesce(a.profit, 0) AS profit,
  coalesce(w.sales_12m, 0) AS sales_12m, date_diff('day', d.last, last_day(g.month)) AS days_since_last_order
FROM g LEFT JOIN a ON a.customer_id IS NOT DISTINCT FROM g.customer_id AND a.m = g.month
LEFT JOIN w ON w.customer_id IS NOT DISTINCT FROM g.customer_id AND w.month = g.month
JOIN d ON d.customer_id IS NOT DISTINCT FROM g.customer_id AND d.month = g.month
