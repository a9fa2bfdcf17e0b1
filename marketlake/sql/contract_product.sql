-- Valid rows of the product table: candidates meeting every rule, parents checked first.
WITH
product_category_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS product_category_id, code AS product_category_name, CAST(NULL AS VARCHAR) AS product_category_description FROM (SELECT DISTINCT product_category_name AS code FROM catalog_products WHERE product_category_name IS NOT NULL)),
product_category_checked AS (SELECT x.*, list_filter([CASE WHEN (product_category_id IS NOT NULL AND v_product_category_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(product_category_name, ' ')) > 255, false) OR coalesce(length(rtrim(product_category_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN product_category_name IS NULL THEN 'not_null' END, CASE WHEN (product_category_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (product_category_name IS NOT NULL AND _uq_n_product_category_name > 1) THEN 'unique' END, CASE WHEN coalesce(product_category_name <> lower(product_category_name), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.product_category_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.product_category_id AS INTEGER) END AS v_product_category_id, CASE WHEN length(c.product_category_name) > 255 THEN substr(c.product_category_name, 1, 255) ELSE c.product_category_name END AS v_product_category_name, CASE WHEN length(c.product_category_description) > 255 THEN substr(c.product_category_description, 1, 255) ELSE c.product_category_description END AS v_product_category_description, count(*) OVER (PARTITION BY c.product_category_id) AS _pk_n, count(*) OVER (PARTITION BY c.product_category_name) AS _uq_n_product_category_name FROM product_category_cand c) x),
product_category_valid AS (SELECT v_product_category_id AS product_category_id, v_product_category_name AS product_category_name, v_product_category_description AS product_category_description FROM product_category_checked WHERE len(failed_rules) = 0),
product_cand AS (SELECT p.product_id, c.product_category_id, p.product_name_length AS name_length, p.product_description_length AS description_length, p.product_photos_qty AS photos_qty, p.product_weight_g AS weight_g, p.product_length_cm AS length_cm, p.product_height_cm AS height_cm, p.product_width_cm AS width_cm FROM (SELECT DISTINCT * FROM catalog_products) p LEFT JOIN product_category_cand c ON c.product_category_name = p.product_category_name),
product_checked AS (SELECT x.*, list_filter([CASE WHEN (product_category_id IS NOT NULL AND v_product_category_id IS NULL) OR (name_length IS NOT NULL AND v_name_length IS NULL) OR (description_length IS NOT NULL AND v_description_length IS NULL) OR (photos_qty IS NOT NULL AND v_photos_qty IS NULL) OR (weight_g IS NOT NULL AND v_weight_g IS NULL) OR (length_cm IS NOT NULL AND v_length_cm IS NULL) OR (height_cm IS NOT NULL AND v_height_cm IS NULL) OR (width_cm IS NOT NULL AND v_width_cm IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(product_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN (product_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (product_category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category_valid pv WHERE pv.product_category_id = x.v_product_category_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_name_length < 0, false) OR coalesce(v_description_length < 0, false) OR coalesce(v_photos_qty < 0, false) OR coalesce(v_weight_g < 0, false) OR coalesce(v_length_cm < 0, false) OR coalesce(v_height_cm < 0, false) OR coalesce(v_width_cm < 0, false) THEN 'non_negative' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.product_id) > 255 THEN substr(c.product_id, 1, 255) ELSE c.product_id END AS v_product_id, CASE WHEN c.product_category_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.product_category_id AS INTEGER) END AS v_product_category_id, CASE WHEN c.name_length BETWEEN -2147483648 AND 2147483647 THEN CAST(c.name_length AS INTEGER) END AS v_name_length, CASE WHEN c.description_length BETWEEN -2147483648 AND 2147483647 THEN CAST(c.description_length AS INTEGER) END AS v_description_length, CASE WHEN c.photos_qty BETWEEN -2147483648 AND 2147483647 THEN CAST(c.photos_qty AS INTEGER) END AS v_photos_qty, CASE WHEN c.weight_g BETWEEN -2147483648 AND 2147483647 THEN CAST(c.weight_g AS INTEGER) END AS v_weight_g, CASE WHEN c.length_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.length_cm AS INTEGER) END AS v_length_cm, CASE WHEN c.height_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.height_cm AS INTEGER) END AS v_height_cm, CASE WHEN c.width_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.width_cm AS INTEGER) END AS v_width_cm, count(*) OVER (PARTITION BY c.product_id) AS _pk_n FROM product_cand c) x),
product_valid AS (SELECT v_product_id AS product_id, v_product_category_id AS product_category_id, v_name_length AS name_length, v_description_length AS description_length, v_photos_qty AS photos_qty, v_weight_g AS weight_g, v_length_cm AS length_cm, v_height_cm AS height_cm, v_width_cm AS width_cm FROM product_checked WHERE len(failed_rules) = 0)
SELECT * FROM product_valid
