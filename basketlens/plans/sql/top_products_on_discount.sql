-- Five product names with most discounted sales.
WITH l AS (SELECT DISTINCT * FROM order_lines),
d AS (SELECT * FROM l WHERE discount > 0),
c AS (SELECT product_name, sum(sales) AS s FROM d GROUP BY 1)
SELECT product_name, CAST(s AS DOUBLE) AS discounted_sales, CAST(s AS DOUBLE) * 100.0 / (SELECT CAST(sum(sales) AS DOUBLE) FROM d) AS percentage
FROM c ORDER BY s DESC, product_name LIMIT 5
