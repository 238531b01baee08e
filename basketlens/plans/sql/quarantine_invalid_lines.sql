-- Invalid lines with the rule each breaks.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT row_id, 'bad_quantity' AS reason, quantity, discount FROM l WHERE quantity <= 0
UNION ALL
SELECT row_id, 'bad_discount', quantity, discount FROM l WHERE discount < 0 OR discount > 1
