-- Sales, profit and margin per sub-category, discounted versus not.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT category, sub_category, discount > 0 AS discounted, count(*) AS lines, CAST(sum(sales) AS DOUBLE) AS sales,
  CAST(sum(profit) AS DOUBLE) AS profit,
  CASE WHEN sum(sales) = 0 THEN NULL ELSE CAST(sum(profit) AS DOUBLE) * 100.0 / CAST(sum(sales) AS DOUBLE) END AS margin_pct
FROM l GROUP BY 1, 2, 3
