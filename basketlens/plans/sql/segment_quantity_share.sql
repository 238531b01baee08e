-- Units per segment and their rounded share of all units.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT segment, sum(quantity) AS quantity,
  CAST(round_even(sum(quantity) * 100.0 / (SELECT sum(quantity) FROM l), 0) AS DOUBLE) AS percentage
FROM l GROUP BY 1
