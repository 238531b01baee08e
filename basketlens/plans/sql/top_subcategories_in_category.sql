-- Three sub-categories per category by product-orders.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT category, sub_category, count(DISTINCT (product_id, order_id, customer_id)) AS product_orders FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY product_orders DESC, sub_category) AS rn FROM c)
SELECT category, sub_category, product_orders, product_orders * 100.0 / (SELECT count(*) FROM (SELECT DISTINCT product_id, order_id, customer_id FROM l)) AS percentage FROM r WHERE rn <= 3
