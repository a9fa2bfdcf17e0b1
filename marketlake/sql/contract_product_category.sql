-- Valid rows of the product_category table: candidates meeting every rule, parents checked first.
WITH
product_category_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS product_category_id, code AS product_category_name, CAST(NULL AS VARCHAR) AS product_category_description FROM (SELECT DISTINCT product_category_name AS code FROM catalog_products WHERE product_category_name IS NOT NULL)),
product_category_checked AS (SELECT x.*, list_filter([CASE WHEN (product_category_id IS NOT NULL AND v_product_category_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(product_category_name, ' ')) > 255, false) OR coalesce(length(rtrim(product_category_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN product_category_name IS NULL THEN 'not_null' END, CASE WHEN (product_category_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (product_category_name IS NOT NULL AND _uq_n_product_category_name > 1) THEN 'unique' END, CASE WHEN coalesce(product_category_name <> lower(product_category_name), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.product_category_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.product_category_id AS INTEGER) END AS v_product_category_id, CASE WHEN length(c.product_category_name) > 255 THEN substr(c.product_category_name, 1, 255) ELSE c.product_category_name END AS v_product_category_name, CASE WHEN length(c.product_category_description) > 255 THEN substr(c.product_category_description, 1, 255) ELSE c.product_category_description END AS v_product_category_description, count(*) OVER (PARTITION BY c.product_category_id) AS _pk_n, count(*) OVER (PARTITION BY c.product_category_name) AS _uq_n_product_category_name FROM product_category_cand c) x),
product_category_valid AS (SELECT v_product_category_id AS product_category_id, v_product_category_name AS product_category_name, v_product_category_description AS product_category_description FROM product_category_checked WHERE len(failed_rules) = 0)
SELECT * FROM product_category_valid
