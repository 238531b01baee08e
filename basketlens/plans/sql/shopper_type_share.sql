-- Customers and percentage per shopper type.
WITH l AS (SELECT DISTINCT * FROM order_lines),
s AS (
  SELECT customer_id,
    sum(CASE WHEN discount > 0 THEN quantity ELSE 0 END) AS dq,
    sum(CASE WHEN discount = 0 THEN quantity ELSE 0 END) AS uq,
    sum(CASE WHEN discount > 0 THEN sales ELSE 0 END) AS ds,
    sum(CASE WHEN discount = 0 THEN sales ELSE 0 END) AS us
  FROM l GROUP BY 1),
st AS (SELECT *, CASE WHEN (dq > uq AND ds > us) OR ds >= 2 * us THEN 'promotional_shopper' ELSE 'Regular_shopper' END AS shopper_type FROM s)
SELECT shopper_type, count(*) AS customers, count(*) * 100.0 / (SELECT count(*) FROM st) AS percentage FROM st GROUP BY 1
