-- 100 equal-count revenue tiles over all customers, with the global rank.
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT customer_id, sum(sales) AS revenue FROM l GROUP BY 1)
SELECT customer_id, CAST(revenue AS DOUBLE) AS revenue, row_number() OVER (ORDER BY revenue, customer_id) AS rank,
  CAST(ntile(100) OVER (ORDER BY revenue, customer_id) AS INTEGER) AS tile FROM r
