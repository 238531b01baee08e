-- Mean customer discount per order, and its complement.
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT customer_id, order_id, sum(discount) AS d FROM l GROUP BY 1, 2),
c AS (SELECT customer_id, avg(d) * 100 AS cd FROM o GROUP BY 1)
SELECT CAST(avg(cd) AS DOUBLE) AS discount_shopping_percentage, 100.0 - CAST(avg(cd) AS DOUBLE) AS regular_shopping_percentage FROM c
