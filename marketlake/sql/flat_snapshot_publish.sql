-- Rows copied into each lookup snapshot.
SELECT 'ref-product-category-name-translation' AS dataset, count(*) AS row_count FROM category_names
UNION ALL SELECT 'ref-geolocation', count(*) FROM geo_points
