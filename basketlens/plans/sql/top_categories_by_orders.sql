-- Categories by product-orders.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT category, count(DISTINCT (product_id, order_id, customer_id)) AS product_orders FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY product_orders DESC, category) AS rn FROM c)
SELECT category, product_orders, product_orders * 100.0 / (SELECT count(*) FROM (SELECT DISTINCT product_id, order_id, customer_id FROM l)) AS percentage FROM r WHERE rn <= 5
