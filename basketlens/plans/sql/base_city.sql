-- Home city: most orders, units, sales; ties kept.
WITH l AS (SELECT DISTINCT * FROM order_lines),
act AS (SELECT customer_id, city, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(sales) AS sales FROM l GROUP BY ALL)
SELECT customer_id, city FROM (SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY orders DESC, units DESC, sales DESC) AS rk FROM act) WHERE rk = 1
