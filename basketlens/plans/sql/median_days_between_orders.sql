-- Median days between consecutive orders per customer, rounded half to even.
WITH l AS (SELECT DISTINCT * FROM order_lines),
o AS (SELECT customer_id, order_id, max(order_date) AS d FROM l GROUP BY 1, 2),
g AS (SELECT customer_id, date_diff('day', lag(d) OVER (PARTITION BY customer_id ORDER BY d, order_id), d) AS gap FROM o),
m AS (SELECT customer_id, median(gap) AS med FROM g WHERE gap IS NOT NULL GROUP BY 1)
SELECT c.customer_id, CAST(round_even(m.med, 0) AS DOUBLE) AS median_days_bw_transaction
FROM (SELECT DISTINCT customer_id FROM l) c LEFT JOIN m USING (customer_id)
