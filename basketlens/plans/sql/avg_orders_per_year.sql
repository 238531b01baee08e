-- Mean over customers of mean orders per active year.
WITH l AS (SELECT DISTINCT * FROM order_lines),
yo AS (SELECT customer_id, year(order_date) AS y, count(DISTINCT order_id) AS n FROM l GROUP BY 1, 2),
opy AS (SELECT customer_id, avg(n) AS opy FROM yo GROUP BY 1)
SELECT avg(opy) AS avg_order_per_year FROM opy
