-- Line-weighted mean shipping hours per customer, two decimals, halves away from zero.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT customer_id, CAST(round(avg(date_diff('day', order_date, ship_date) * 24.0), 2) AS DOUBLE) AS avg_shipping_hours
FROM l GROUP BY 1
