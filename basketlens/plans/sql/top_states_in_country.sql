-- Three states with most orders in every country.
WITH l AS (SELECT DISTINCT * FROM order_lines),
c AS (SELECT country, state, count(DISTINCT (order_id, customer_id)) AS orders FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY orders DESC, state) AS rn FROM c)
SELECT country, state, orders, orders * 100.0 / (SELECT count(*) FROM (SELECT DISTINCT order_id, customer_id FROM l)) AS percentage FROM r WHERE rn <= 3
