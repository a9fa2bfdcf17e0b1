-- Valid rows of the order_item table: candidates meeting every rule, parents checked first.
WITH
location_cand AS (SELECT DISTINCT location_id, city, state FROM geo_points),
location_checked AS (SELECT x.*, list_filter([CASE WHEN (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(city, ' ')) > 50, false) OR coalesce(length(rtrim(state, ' ')) > 50, false) THEN 'max_length' END, CASE WHEN city IS NULL OR state IS NULL THEN 'not_null' END, CASE WHEN (location_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN coalesce(city <> lower(city), false) OR coalesce(state <> lower(state), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, CASE WHEN length(c.city) > 50 THEN substr(c.city, 1, 50) ELSE c.city END AS v_city, CASE WHEN length(c.state) > 50 THEN substr(c.state, 1, 50) ELSE c.state END AS v_state, count(*) OVER (PARTITION BY c.location_id) AS _pk_n FROM location_cand c) x),
location_valid AS (SELECT v_location_id AS location_id, v_city AS city, v_state AS state FROM location_checked WHERE len(failed_rules) = 0),
order_status_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS order_status_type_id, code AS order_status_type_code, CAST(NULL AS VARCHAR) AS order_status_type_description FROM (SELECT DISTINCT order_status AS code FROM shop_orders WHERE order_status IS NOT NULL)),
order_status_type_checked AS (SELECT x.*, list_filter([CASE WHEN (order_status_type_id IS NOT NULL AND v_order_status_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_status_type_code, ' ')) > 255, false) OR coalesce(length(rtrim(order_status_type_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_status_type_code IS NULL THEN 'not_null' END, CASE WHEN (order_status_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_status_type_code IS NOT NULL AND _uq_n_order_status_type_code > 1) THEN 'unique' END, CASE WHEN coalesce(order_status_type_code <> lower(order_status_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.order_status_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.order_status_type_id AS INTEGER) END AS v_order_status_type_id, CASE WHEN length(c.order_status_type_code) > 255 THEN substr(c.order_status_type_code, 1, 255) ELSE c.order_status_type_code END AS v_order_status_type_code, CASE WHEN length(c.order_status_type_description) > 255 THEN substr(c.order_status_type_description, 1, 255) ELSE c.order_status_type_description END AS v_order_status_type_description, count(*) OVER (PARTITION BY c.order_status_type_id) AS _pk_n, count(*) OVER (PARTITION BY c.order_status_type_code) AS _uq_n_order_status_type_code FROM order_status_type_cand c) x),
order_status_type_valid AS (SELECT v_order_status_type_id AS order_status_type_id, v_order_status_type_code AS order_status_type_code, v_order_status_type_description AS order_status_type_description FROM order_status_type_checked WHERE len(failed_rules) = 0),
product_category_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS product_category_id, code AS product_category_name, CAST(NULL AS VARCHAR) AS product_category_description FROM (SELECT DISTINCT product_category_name AS code FROM catalog_products WHERE product_category_name IS NOT NULL)),
product_category_checked AS (SELECT x.*, list_filter([CASE WHEN (product_category_id IS NOT NULL AND v_product_category_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(product_category_name, ' ')) > 255, false) OR coalesce(length(rtrim(product_category_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN product_category_name IS NULL THEN 'not_null' END, CASE WHEN (product_category_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (product_category_name IS NOT NULL AND _uq_n_product_category_name > 1) THEN 'unique' END, CASE WHEN coalesce(product_category_name <> lower(product_category_name), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.product_category_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.product_category_id AS INTEGER) END AS v_product_category_id, CASE WHEN length(c.product_category_name) > 255 THEN substr(c.product_category_name, 1, 255) ELSE c.product_category_name END AS v_product_category_name, CASE WHEN length(c.product_category_description) > 255 THEN substr(c.product_category_description, 1, 255) ELSE c.product_category_description END AS v_product_category_description, count(*) OVER (PARTITION BY c.product_category_id) AS _pk_n, count(*) OVER (PARTITION BY c.product_category_name) AS _uq_n_product_category_name FROM product_category_cand c) x),
product_category_valid AS (SELECT v_product_category_id AS product_category_id, v_product_category_name AS product_category_name, v_product_category_description AS product_category_description FROM product_category_checked WHERE len(failed_rules) = 0),
customer_cand AS (SELECT DISTINCT customer_id, location_id FROM buyers),
customer_checked AS (SELECT x.*, list_filter([CASE WHEN (customer_id IS NOT NULL AND v_customer_id IS NULL) OR (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN location_id IS NULL THEN 'not_null' END, CASE WHEN (customer_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_valid pv WHERE pv.location_id = x.v_location_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.customer_id AS INTEGER) END AS v_customer_id, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, count(*) OVER (PARTITION BY c.customer_id) AS _pk_n FROM customer_cand c) x),
customer_valid AS (SELECT v_customer_id AS customer_id, v_location_id AS location_id FROM customer_checked WHERE len(failed_rules) = 0),
seller_cand AS (SELECT DISTINCT seller_id, location_id FROM merchants),
seller_checked AS (SELECT x.*, list_filter([CASE WHEN (seller_id IS NOT NULL AND v_seller_id IS NULL) OR (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN location_id IS NULL THEN 'not_null' END, CASE WHEN (seller_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_valid pv WHERE pv.location_id = x.v_location_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.seller_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.seller_id AS INTEGER) END AS v_seller_id, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, count(*) OVER (PARTITION BY c.seller_id) AS _pk_n FROM seller_cand c) x),
seller_valid AS (SELECT v_seller_id AS seller_id, v_location_id AS location_id FROM seller_checked WHERE len(failed_rules) = 0),
product_cand AS (SELECT p.product_id, c.product_category_id, p.product_name_length AS name_length, p.product_description_length AS description_length, p.product_photos_qty AS photos_qty, p.product_weight_g AS weight_g, p.product_length_cm AS length_cm, p.product_height_cm AS height_cm, p.product_width_cm AS width_cm FROM (SELECT DISTINCT * FROM catalog_products) p LEFT JOIN product_category_cand c ON c.product_category_name = p.product_category_name),
product_checked AS (SELECT x.*, list_filter([CASE WHEN (product_category_id IS NOT NULL AND v_product_category_id IS NULL) OR (name_length IS NOT NULL AND v_name_length IS NULL) OR (description_length IS NOT NULL AND v_description_length IS NULL) OR (photos_qty IS NOT NULL AND v_photos_qty IS NULL) OR (weight_g IS NOT NULL AND v_weight_g IS NULL) OR (length_cm IS NOT NULL AND v_length_cm IS NULL) OR (height_cm IS NOT NULL AND v_height_cm IS NULL) OR (width_cm IS NOT NULL AND v_width_cm IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(product_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN (product_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (product_category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category_valid pv WHERE pv.product_category_id = x.v_product_category_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_name_length < 0, false) OR coalesce(v_description_length < 0, false) OR coalesce(v_photos_qty < 0, false) OR coalesce(v_weight_g < 0, false) OR coalesce(v_length_cm < 0, false) OR coalesce(v_height_cm < 0, false) OR coalesce(v_width_cm < 0, false) THEN 'non_negative' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.product_id) > 255 THEN substr(c.product_id, 1, 255) ELSE c.product_id END AS v_product_id, CASE WHEN c.product_category_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.product_category_id AS INTEGER) END AS v_product_category_id, CASE WHEN c.name_length BETWEEN -2147483648 AND 2147483647 THEN CAST(c.name_length AS INTEGER) END AS v_name_length, CASE WHEN c.description_length BETWEEN -2147483648 AND 2147483647 THEN CAST(c.description_length AS INTEGER) END AS v_description_length, CASE WHEN c.photos_qty BETWEEN -2147483648 AND 2147483647 THEN CAST(c.photos_qty AS INTEGER) END AS v_photos_qty, CASE WHEN c.weight_g BETWEEN -2147483648 AND 2147483647 THEN CAST(c.weight_g AS INTEGER) END AS v_weight_g, CASE WHEN c.length_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.length_cm AS INTEGER) END AS v_length_cm, CASE WHEN c.height_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.height_cm AS INTEGER) END AS v_height_cm, CASE WHEN c.width_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.width_cm AS INTEGER) END AS v_width_cm, count(*) OVER (PARTITION BY c.product_id) AS _pk_n FROM product_cand c) x),
product_valid AS (SELECT v_product_id AS product_id, v_product_category_id AS product_category_id, v_name_length AS name_length, v_description_length AS description_length, v_photos_qty AS photos_qty, v_weight_g AS weight_g, v_length_cm AS length_cm, v_height_cm AS height_cm, v_width_cm AS width_cm FROM product_checked WHERE len(failed_rules) = 0),
orders_cand AS (SELECT o.order_id, o.customer_id, s.order_status_type_id AS status_id, o.order_purchase_timestamp AS purchase_timestamp, o.order_estimated_delivery_date AS estimated_delivery_date FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date FROM shop_orders) o LEFT JOIN order_status_type_cand s ON s.order_status_type_code = o.order_status),
orders_checked AS (SELECT x.*, list_filter([CASE WHEN (customer_id IS NOT NULL AND v_customer_id IS NULL) OR (status_id IS NOT NULL AND v_status_id IS NULL) OR (purchase_timestamp IS NOT NULL AND v_purchase_timestamp IS NULL) OR (estimated_delivery_date IS NOT NULL AND v_estimated_delivery_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN customer_id IS NULL THEN 'not_null' END, CASE WHEN (order_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_valid pv WHERE pv.customer_id = x.v_customer_id)) OR (status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status_type_valid pv WHERE pv.order_status_type_id = x.v_status_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.customer_id AS INTEGER) END AS v_customer_id, CASE WHEN c.status_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.status_id AS INTEGER) END AS v_status_id, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.purchase_timestamp, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_purchase_timestamp, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.estimated_delivery_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_estimated_delivery_date, count(*) OVER (PARTITION BY c.order_id) AS _pk_n FROM orders_cand c) x),
orders_valid AS (SELECT v_order_id AS order_id, v_customer_id AS customer_id, v_status_id AS status_id, v_purchase_timestamp AS purchase_timestamp, v_estimated_delivery_date AS estimated_delivery_date FROM orders_checked WHERE len(failed_rules) = 0),
order_item_cand AS (SELECT DISTINCT order_id, order_item_id AS item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items),
order_item_checked AS (SELECT x.*, list_filter([CASE WHEN (item_id IS NOT NULL AND v_item_id IS NULL) OR (seller_id IS NOT NULL AND v_seller_id IS NULL) OR (shipping_limit_date IS NOT NULL AND v_shipping_limit_date IS NULL) OR (price IS NOT NULL AND v_price IS NULL) OR (freight_value IS NOT NULL AND v_freight_value IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) OR coalesce(length(rtrim(product_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_id IS NULL OR item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price IS NULL OR freight_value IS NULL THEN 'not_null' END, CASE WHEN (order_id IS NULL OR item_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_valid pv WHERE pv.order_id = x.v_order_id)) OR (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_valid pv WHERE pv.product_id = x.v_product_id)) OR (seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seller_valid pv WHERE pv.seller_id = x.v_seller_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_price < 0, false) OR coalesce(v_freight_value < 0, false) THEN 'non_negative' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.item_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.item_id AS INTEGER) END AS v_item_id, CASE WHEN length(c.product_id) > 255 THEN substr(c.product_id, 1, 255) ELSE c.product_id END AS v_product_id, CASE WHEN c.seller_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.seller_id AS INTEGER) END AS v_seller_id, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.shipping_limit_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_shipping_limit_date, TRY_CAST(round(TRY_CAST(CAST(c.price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(19,2)) AS v_price, TRY_CAST(round(TRY_CAST(CAST(c.freight_value AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(19,2)) AS v_freight_value, count(*) OVER (PARTITION BY c.order_id, c.item_id) AS _pk_n FROM order_item_cand c) x),
order_item_valid AS (SELECT v_order_id AS order_id, v_item_id AS item_id, v_product_id AS product_id, v_seller_id AS seller_id, v_shipping_limit_date AS shipping_limit_date, v_price AS price, v_freight_value AS freight_value FROM order_item_checked WHERE len(failed_rules) = 0)
SELECT * FROM order_item_valid
