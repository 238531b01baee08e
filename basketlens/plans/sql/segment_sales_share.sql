-- Sales per segment and their rounded share of all sales.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT segment, CAST(sum(sales) AS DOUBLE) AS sales,
  CAST(round_even(CAST(sum(sales) AS DOUBLE) * 100.0 / (SELECT CAST(sum(sales) AS DOUBLE) FROM l), 0) AS DOUBLE) AS percentage
FROM l GROUP BY 1
