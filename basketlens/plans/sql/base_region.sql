-- Region with most orders, then units, then the smallest name.
WITH l AS (SELECT DISTINCT * FROM order_lines),
act AS (SELECT customer_id, region, count(DISTINCT order_id) AS orders, sum(quantity) AS units, sum(sales) AS sales FROM l GROUP BY ALL)
SELECT customer_id, region FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY orders DESC, units DESC, region) AS rn FROM act) WHERE rn = 1
