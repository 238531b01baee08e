-- Lines loaded per UTC day and how many arrived more than 7 days after their order day.
WITH l AS (SELECT DISTINCT * FROM order_lines),
x AS (SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_day, order_date,
  epoch_us(loaded_at) > (CAST(date_diff('day', DATE '1970-01-01', order_date) AS BIGINT) + 7) * 86400000000 AS late FROM l)
SELECT load_day, count(*) AS lines, count(*) FILTER (WHERE late) AS late_lines, min(order_date) FILTER (WHERE late) AS oldest_late_order_date
FROM x GROUP BY 1
