-- Valid distinct lines with the order key added.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT row_id, order_id, order_id || '_' || CAST(customer_id AS VARCHAR) AS order_uid, order_date, ship_date, ship_mode, customer_id,
  customer_name, segment, city, state, country, region, postal_code, product_id, category, sub_category, product_name,
  sales, quantity, discount, profit, loaded_at
FROM l WHERE NOT (quantity <= 0 OR discount < 0 OR discount > 1)
