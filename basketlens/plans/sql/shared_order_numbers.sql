-- Order numbers used by more than one customer.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT order_id, count(DISTINCT customer_id) AS customers, count(*) AS lines, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM l GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
