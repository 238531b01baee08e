-- City with most orders in every state.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT state, city, count(DISTINCT (order_id, customer_id)) AS orders FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY orders DESC, city) AS rn FROM c)
SELECT state, city, orders, orders * 100.0 / (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id FROM l)) AS percentage FROM r WHERE rn <= 1
