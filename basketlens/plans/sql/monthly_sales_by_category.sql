-- Monthly sales, orders, units and profit per category.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT date_trunc('month', order_date)::DATE AS month, category, sum(sales) AS sales,
  count(DISTINCT (order_id, customer_id)) AS orders, sum(quantity) AS quantity, sum(profit) AS profit
FROM l GROUP BY 1, 2
