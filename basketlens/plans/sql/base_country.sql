-- Home country: most orders, units, fewest states, fewest cities, most sales; ties kept.
WITH l AS (SELECT DISTINCT * FROM order_lines),
act AS (SELECT customer_id, country, count(DISTINCT order_id) AS orders, sum(quantity) AS units, count(DISTINCT state) AS states,
  count(DISTINCT city) AS cities, sum(sales) AS sales FROM l GROUP BY 1, 2)
SELECT customer_id, country FROM (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY orders DESC, units DESC, states, cities, sales DESC) AS rk FROM act) WHERE rk = 1
