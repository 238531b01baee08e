-- Lines whose product is unknown or whose product text differs from the catalog.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT row_id, product_id, 'missing_product' AS field, NULL::VARCHAR AS line_value, NULL::VARCHAR AS catalog_value
FROM l WHERE product_id NOT IN (SELECT product_id FROM product_catalog)
UNION ALL
SELECT l.row_id, l.product_id, 'category', l.category, c.category FROM l JOIN product_catalog c USING (product_id) WHERE l.category IS DISTINCT FROM c.category
UNION ALL
SELECT l.row_id, l.product_id, 'sub_category', l.sub_category, c.sub_category FROM l JOIN product_catalog c USING (product_id) WHERE l.sub_category IS DISTINCT FROM c.sub_category
UNION ALL
SELECT l.row_id, l.product_id, 'product_name', l.product_name, c.product_name FROM l JOIN product_catalog c USING (product_id) WHERE l.product_name IS DISTINCT FROM c.product_name
