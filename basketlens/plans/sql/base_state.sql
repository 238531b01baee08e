-- Home state: most orders, units, fewest cities, most sales; ties kept.
WITH l AS (SELECT DISTINCT * FROM order_lines),
act AS (SELECT customer_id, state, count(DISTINCT order_id) AS orders, sum(quantity) AS units, count(DISTINCT city) AS cities,
  sum(sales) AS sales FROM l GROUP BY 1, 2)
SELECT customer_id, state FROM (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY orders DESC, units DESC, cities, sales DESC) AS rk FROM act) WHERE rk = 1
