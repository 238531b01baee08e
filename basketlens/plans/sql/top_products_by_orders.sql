-- Five product names in most orders, against all product-orders.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT product_name, count(DISTINCT (order_id, customer_id)) AS orders FROM l GROUP BY 1)
SELECT product_name, orders, orders * 100.0 / (SELECT count(*) FROM (SELECT DISTINCT product_id, order_id, customer_id FROM l)) AS percentage FROM c ORDER BY orders DESC, product_name LIMIT 5
