-- Lines whose delivery place is not in the geography table.
WITH l AS (SELECT DISTINCT * FROM order_lines)
SELECT row_id, region, country, state, city FROM l
WHERE NOT EXISTS (SELECT 1 FROM geo_areas g WHERE g.region = l.region AND g.country = l.country AND g.state = l.state AND g.city = l.city)
