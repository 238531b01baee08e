-- Five product names with most sales.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT product_name, sum(sales) AS s FROM l GROUP BY 1)
SELECT product_name, CAST(s AS DOUBLE) AS sales, CAST(s AS DOUBLE) * 100.0 / (SELECT CAST(sum(sales) AS DOUBLE) FROM l) AS percentage
FROM c ORDER BY s DESC, product_name LIMIT 5
