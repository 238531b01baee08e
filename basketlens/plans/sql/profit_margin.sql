-- Store total profit, total sales and margin.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT CAST(sum(profit) AS DOUBLE) AS total_profit, CAST(sum(sales) AS DOUBLE) AS total_sales,
  CAST(sum(profit) AS DOUBLE) * 100.0 / CAST(sum(sales) AS DOUBLE) AS profit_margin FROM l
