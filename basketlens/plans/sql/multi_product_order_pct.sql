-- Percentage of a customer's orders with two or more distinct products.
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT customer_id, order_id, count(DISTINCT product_id) AS np FROM l GROUP BY 1, 2)
SELECT customer_id, CAST(sum(CASE WHEN np > 1 THEN 1 ELSE 0 END) AS DOUBLE) * 100.0 / count(*) AS multiple_products_per_order_percentage
FROM o GROUP BY 1
