-- Rows passing every rule but foreign keys, rows valid, and the difference, per relational table.
WITH
location_cand AS (SELECT DISTINCT location_id, city, state FROM geo_points),
location_checked AS (SELECT x.*, list_filter([CASE WHEN (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(city, ' ')) > 50, false) OR coalesce(length(rtrim(state, ' ')) > 50, false) THEN 'max_length' END, CASE WHEN city IS NULL OR state IS NULL THEN 'not_null' END, CASE WHEN (location_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN coalesce(city <> lower(city), false) OR coalesce(state <> lower(state), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, CASE WHEN length(c.city) > 50 THEN substr(c.city, 1, 50) ELSE c.city END AS v_city, CASE WHEN length(c.state) > 50 THEN substr(c.state, 1, 50) ELSE c.state END AS v_state, count(*) OVER (PARTITION BY c.location_id) AS _pk_n FROM location_cand c) x),
location_valid AS (SELECT v_location_id AS location_id, v_city AS city, v_state AS state FROM location_checked WHERE len(failed_rules) = 0),
order_status_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS order_status_type_id, code AS order_status_type_code, CAST(NULL AS VARCHAR) AS order_status_type_description FROM (SELECT DISTINCT order_status AS code FROM shop_orders WHERE order_status IS NOT NULL)),
order_status_type_checked AS (SELECT x.*, list_filter([CASE WHEN (order_status_type_id IS NOT NULL AND v_order_status_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_status_type_code, ' ')) > 255, false) OR coalesce(length(rtrim(order_status_type_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_status_type_code IS NULL THEN 'not_null' END, CASE WHEN (order_status_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_status_type_code IS NOT NULL AND _uq_n_order_status_type_code > 1) THEN 'unique' END, CASE WHEN coalesce(order_status_type_code <> lower(order_status_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.order_status_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.order_status_type_id AS INTEGER) END AS v_order_status_type_id, CASE WHEN length(c.order_status_type_code) > 255 THEN substr(c.order_status_type_code, 1, 255) ELSE c.order_status_type_code END AS v_order_status_type_code, CASE WHEN length(c.order_status_type_description) > 255 THEN substr(c.order_status_type_description, 1, 255) ELSE c.order_status_type_description END AS v_order_status_type_description, count(*) OVER (PARTITION BY c.order_status_type_id) AS _pk_n, count(*) OVER (PARTITION BY c.order_status_type_code) AS _uq_n_order_status_type_code FROM order_status_type_cand c) x),
order_status_type_valid AS (SELECT v_order_status_type_id AS order_status_type_id, v_order_status_type_code AS order_status_type_code, v_order_status_type_description AS order_status_type_description FROM order_status_type_checked WHERE len(failed_rules) = 0),
payment_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS payment_type_id, code AS payment_type_code, CAST(NULL AS VARCHAR) AS payment_type_description FROM (SELECT DISTINCT payment_type AS code FROM order_payments WHERE payment_type IS NOT NULL)),
payment_type_checked AS (SELECT x.*, list_filter([CASE WHEN (payment_type_id IS NOT NULL AND v_payment_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(payment_type_code, ' ')) > 255, false) OR coalesce(length(rtrim(payment_type_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN payment_type_code IS NULL THEN 'not_null' END, CASE WHEN (payment_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (payment_type_code IS NOT NULL AND _uq_n_payment_type_code > 1) THEN 'unique' END, CASE WHEN coalesce(payment_type_code <> lower(payment_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.payment_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.payment_type_id AS INTEGER) END AS v_payment_type_id, CASE WHEN length(c.payment_type_code) > 255 THEN substr(c.payment_type_code, 1, 255) ELSE c.payment_type_code END AS v_payment_type_code, CASE WHEN length(c.payment_type_description) > 255 THEN substr(c.payment_type_description, 1, 255) ELSE c.payment_type_description END AS v_payment_type_description, count(*) OVER (PARTITION BY c.payment_type_id) AS _pk_n, count(*) OVER (PARTITION BY c.payment_type_code) AS _uq_n_payment_type_code FROM payment_type_cand c) x),
payment_type_valid AS (SELECT v_payment_type_id AS payment_type_id, v_payment_type_code AS payment_type_code, v_payment_type_description AS payment_type_description FROM payment_type_checked WHERE len(failed_rules) = 0),
product_category_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS product_category_id, code AS product_category_name, CAST(NULL AS VARCHAR) AS product_category_description FROM (SELECT DISTINCT product_category_name AS code FROM catalog_products WHERE product_category_name IS NOT NULL)),
product_category_checked AS (SELECT x.*, list_filter([CASE WHEN (product_category_id IS NOT NULL AND v_product_category_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(product_category_name, ' ')) > 255, false) OR coalesce(length(rtrim(product_category_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN product_category_name IS NULL THEN 'not_null' END, CASE WHEN (product_category_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (product_category_name IS NOT NULL AND _uq_n_product_category_name > 1) THEN 'unique' END, CASE WHEN coalesce(product_category_name <> lower(product_category_name), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.product_category_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.product_category_id AS INTEGER) END AS v_product_category_id, CASE WHEN length(c.product_category_name) > 255 THEN substr(c.product_category_name, 1, 255) ELSE c.product_category_name END AS v_product_category_name, CASE WHEN length(c.product_category_description) > 255 THEN substr(c.product_category_description, 1, 255) ELSE c.product_category_description END AS v_product_category_description, count(*) OVER (PARTITION BY c.product_category_id) AS _pk_n, count(*) OVER (PARTITION BY c.product_category_name) AS _uq_n_product_category_name FROM product_category_cand c) x),
product_category_valid AS (SELECT v_product_category_id AS product_category_id, v_product_category_name AS product_category_name, v_product_category_description AS product_category_description FROM product_category_checked WHERE len(failed_rules) = 0),
origin_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS origin_id, code AS origin_code, CAST(NULL AS VARCHAR) AS origin_description FROM (SELECT DISTINCT origin AS code FROM lead_contacts WHERE origin IS NOT NULL)),
origin_checked AS (SELECT x.*, list_filter([CASE WHEN (origin_id IS NOT NULL AND v_origin_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(origin_code, ' ')) > 255, false) OR coalesce(length(rtrim(origin_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN origin_code IS NULL THEN 'not_null' END, CASE WHEN (origin_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (origin_code IS NOT NULL AND _uq_n_origin_code > 1) THEN 'unique' END, CASE WHEN coalesce(origin_code <> lower(origin_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.origin_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.origin_id AS INTEGER) END AS v_origin_id, CASE WHEN length(c.origin_code) > 255 THEN substr(c.origin_code, 1, 255) ELSE c.origin_code END AS v_origin_code, CASE WHEN length(c.origin_description) > 255 THEN substr(c.origin_description, 1, 255) ELSE c.origin_description END AS v_origin_description, count(*) OVER (PARTITION BY c.origin_id) AS _pk_n, count(*) OVER (PARTITION BY c.origin_code) AS _uq_n_origin_code FROM origin_cand c) x),
origin_valid AS (SELECT v_origin_id AS origin_id, v_origin_code AS origin_code, v_origin_description AS origin_description FROM origin_checked WHERE len(failed_rules) = 0),
lead_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS lead_type_id, code AS lead_type_code, CAST(NULL AS VARCHAR) AS lead_type_description FROM (SELECT DISTINCT lead_type AS code FROM won_deals WHERE lead_type IS NOT NULL)),
lead_type_checked AS (SELECT x.*, list_filter([CASE WHEN (lead_type_id IS NOT NULL AND v_lead_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(lead_type_code, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN lead_type_code IS NULL THEN 'not_null' END, CASE WHEN (lead_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN coalesce(lead_type_code <> lower(lead_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.lead_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.lead_type_id AS INTEGER) END AS v_lead_type_id, CASE WHEN length(c.lead_type_code) > 255 THEN substr(c.lead_type_code, 1, 255) ELSE c.lead_type_code END AS v_lead_type_code, c.lead_type_description AS v_lead_type_description, count(*) OVER (PARTITION BY c.lead_type_id) AS _pk_n FROM lead_type_cand c) x),
lead_type_valid AS (SELECT v_lead_type_id AS lead_type_id, v_lead_type_code AS lead_type_code, v_lead_type_description AS lead_type_description FROM lead_type_checked WHERE len(failed_rules) = 0),
customer_cand AS (SELECT DISTINCT customer_id, location_id FROM buyers),
customer_checked AS (SELECT x.*, list_filter([CASE WHEN (customer_id IS NOT NULL AND v_customer_id IS NULL) OR (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN location_id IS NULL THEN 'not_null' END, CASE WHEN (customer_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_valid pv WHERE pv.location_id = x.v_location_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.customer_id AS INTEGER) END AS v_customer_id, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, count(*) OVER (PARTITION BY c.customer_id) AS _pk_n FROM customer_cand c) x),
customer_valid AS (SELECT v_customer_id AS customer_id, v_location_id AS location_id FROM customer_checked WHERE len(failed_rules) = 0),
seller_cand AS (SELECT DISTINCT seller_id, location_id FROM merchants),
seller_checked AS (SELECT x.*, list_filter([CASE WHEN (seller_id IS NOT NULL AND v_seller_id IS NULL) OR (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN location_id IS NULL THEN 'not_null' END, CASE WHEN (seller_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_valid pv WHERE pv.location_id = x.v_location_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.seller_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.seller_id AS INTEGER) END AS v_seller_id, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, count(*) OVER (PARTITION BY c.seller_id) AS _pk_n FROM seller_cand c) x),
seller_valid AS (SELECT v_seller_id AS seller_id, v_location_id AS location_id FROM seller_checked WHERE len(failed_rules) = 0),
product_cand AS (SELECT p.product_id, c.product_category_id, p.product_name_length AS name_length, p.product_description_length AS description_length, p.product_photos_qty AS photos_qty, p.product_weight_g AS weight_g, p.product_length_cm AS length_cm, p.product_height_cm AS height_cm, p.product_width_cm AS width_cm FROM (SELECT DISTINCT * FROM catalog_products) p LEFT JOIN product_category_cand c ON c.product_category_name = p.product_category_name),
product_checked AS (SELECT x.*, list_filter([CASE WHEN (product_category_id IS NOT NULL AND v_product_category_id IS NULL) OR (name_length IS NOT NULL AND v_name_length IS NULL) OR (description_length IS NOT NULL AND v_description_length IS NULL) OR (photos_qty IS NOT NULL AND v_photos_qty IS NULL) OR (weight_g IS NOT NULL AND v_weight_g IS NULL) OR (length_cm IS NOT NULL AND v_length_cm IS NULL) OR (height_cm IS NOT NULL AND v_height_cm IS NULL) OR (width_cm IS NOT NULL AND v_width_cm IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(product_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN (product_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (product_category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_category_valid pv WHERE pv.product_category_id = x.v_product_category_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_name_length < 0, false) OR coalesce(v_description_length < 0, false) OR coalesce(v_photos_qty < 0, false) OR coalesce(v_weight_g < 0, false) OR coalesce(v_length_cm < 0, false) OR coalesce(v_height_cm < 0, false) OR coalesce(v_width_cm < 0, false) THEN 'non_negative' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.product_id) > 255 THEN substr(c.product_id, 1, 255) ELSE c.product_id END AS v_product_id, CASE WHEN c.product_category_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.product_category_id AS INTEGER) END AS v_product_category_id, CASE WHEN c.name_length BETWEEN -2147483648 AND 2147483647 THEN CAST(c.name_length AS INTEGER) END AS v_name_length, CASE WHEN c.description_length BETWEEN -2147483648 AND 2147483647 THEN CAST(c.description_length AS INTEGER) END AS v_description_length, CASE WHEN c.photos_qty BETWEEN -2147483648 AND 2147483647 THEN CAST(c.photos_qty AS INTEGER) END AS v_photos_qty, CASE WHEN c.weight_g BETWEEN -2147483648 AND 2147483647 THEN CAST(c.weight_g AS INTEGER) END AS v_weight_g, CASE WHEN c.length_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.length_cm AS INTEGER) END AS v_length_cm, CASE WHEN c.height_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.height_cm AS INTEGER) END AS v_height_cm, CASE WHEN c.width_cm BETWEEN -2147483648 AND 2147483647 THEN CAST(c.width_cm AS INTEGER) END AS v_width_cm, count(*) OVER (PARTITION BY c.product_id) AS _pk_n FROM product_cand c) x),
product_valid AS (SELECT v_product_id AS product_id, v_product_category_id AS product_category_id, v_name_length AS name_length, v_description_length AS description_length, v_photos_qty AS photos_qty, v_weight_g AS weight_g, v_length_cm AS length_cm, v_height_cm AS height_cm, v_width_cm AS width_cm FROM product_checked WHERE len(failed_rules) = 0),
marketing_qualified_lead_cand AS (SELECT l.mql_id, l.first_contact_date, l.landing_page_id, o.origin_id FROM (SELECT DISTINCT mql_id, first_contact_date, landing_page_id, origin FROM lead_contacts) l LEFT JOIN origin_cand o ON o.origin_code = l.origin),
marketing_qualified_lead_checked AS (SELECT x.*, list_filter([CASE WHEN (first_contact_date IS NOT NULL AND v_first_contact_date IS NULL) OR (landing_page_id IS NOT NULL AND v_landing_page_id IS NULL) OR (origin_id IS NOT NULL AND v_origin_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(mql_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN first_contact_date IS NULL THEN 'not_null' END, CASE WHEN (mql_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (origin_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM origin_valid pv WHERE pv.origin_id = x.v_origin_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.mql_id) > 255 THEN substr(c.mql_id, 1, 255) ELSE c.mql_id END AS v_mql_id, CASE WHEN c.first_contact_date BETWEEN -2147483648 AND 2147483647 THEN CAST(c.first_contact_date AS INTEGER) END AS v_first_contact_date, CASE WHEN c.landing_page_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.landing_page_id AS INTEGER) END AS v_landing_page_id, CASE WHEN c.origin_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.origin_id AS INTEGER) END AS v_origin_id, count(*) OVER (PARTITION BY c.mql_id) AS _pk_n FROM marketing_qualified_lead_cand c) x),
marketing_qualified_lead_valid AS (SELECT v_mql_id AS mql_id, v_first_contact_date AS first_contact_date, v_landing_page_id AS landing_page_id, v_origin_id AS origin_id FROM marketing_qualified_lead_checked WHERE len(failed_rules) = 0),
orders_cand AS (SELECT o.order_id, o.customer_id, s.order_status_type_id AS status_id, o.order_purchase_timestamp AS purchase_timestamp, o.order_estimated_delivery_date AS estimated_delivery_date FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date FROM shop_orders) o LEFT JOIN order_status_type_cand s ON s.order_status_type_code = o.order_status),
orders_checked AS (SELECT x.*, list_filter([CASE WHEN (customer_id IS NOT NULL AND v_customer_id IS NULL) OR (status_id IS NOT NULL AND v_status_id IS NULL) OR (purchase_timestamp IS NOT NULL AND v_purchase_timestamp IS NULL) OR (estimated_delivery_date IS NOT NULL AND v_estimated_delivery_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN customer_id IS NULL THEN 'not_null' END, CASE WHEN (order_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_valid pv WHERE pv.customer_id = x.v_customer_id)) OR (status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status_type_valid pv WHERE pv.order_status_type_id = x.v_status_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.customer_id AS INTEGER) END AS v_customer_id, CASE WHEN c.status_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.status_id AS INTEGER) END AS v_status_id, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.purchase_timestamp, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_purchase_timestamp, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.estimated_delivery_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_estimated_delivery_date, count(*) OVER (PARTITION BY c.order_id) AS _pk_n FROM orders_cand c) x),
orders_valid AS (SELECT v_order_id AS order_id, v_customer_id AS customer_id, v_status_id AS status_id, v_purchase_timestamp AS purchase_timestamp, v_estimated_delivery_date AS estimated_delivery_date FROM orders_checked WHERE len(failed_rules) = 0),
closed_deal_cand AS (SELECT d.mql_id, t.lead_type_id, d.seller_id, d.won_date, d.business_segment FROM (SELECT DISTINCT mql_id, seller_id, lead_type, business_segment, won_date FROM won_deals) d LEFT JOIN lead_type_cand t ON t.lead_type_code = d.lead_type),
closed_deal_checked AS (SELECT x.*, list_filter([CASE WHEN (lead_type_id IS NOT NULL AND v_lead_type_id IS NULL) OR (seller_id IS NOT NULL AND v_seller_id IS NULL) OR (won_date IS NOT NULL AND v_won_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(mql_id, ' ')) > 255, false) OR coalesce(length(rtrim(business_segment, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN mql_id IS NULL OR seller_id IS NULL OR won_date IS NULL THEN 'not_null' END, CASE WHEN (mql_id IS NULL OR seller_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (mql_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM marketing_qualified_lead_valid pv WHERE pv.mql_id = x.v_mql_id)) OR (lead_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lead_type_valid pv WHERE pv.lead_type_id = x.v_lead_type_id)) OR (seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seller_valid pv WHERE pv.seller_id = x.v_seller_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.mql_id) > 255 THEN substr(c.mql_id, 1, 255) ELSE c.mql_id END AS v_mql_id, CASE WHEN c.lead_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.lead_type_id AS INTEGER) END AS v_lead_type_id, CASE WHEN c.seller_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.seller_id AS INTEGER) END AS v_seller_id, CASE WHEN c.won_date BETWEEN -2147483648 AND 2147483647 THEN CAST(c.won_date AS INTEGER) END AS v_won_date, CASE WHEN length(c.business_segment) > 255 THEN substr(c.business_segment, 1, 255) ELSE c.business_segment END AS v_business_segment, count(*) OVER (PARTITION BY c.mql_id, c.seller_id) AS _pk_n FROM closed_deal_cand c) x),
closed_deal_valid AS (SELECT v_mql_id AS mql_id, v_lead_type_id AS lead_type_id, v_seller_id AS seller_id, v_won_date AS won_date, v_business_segment AS business_segment FROM closed_deal_checked WHERE len(failed_rules) = 0),
order_item_cand AS (SELECT DISTINCT order_id, order_item_id AS item_id, product_id, seller_id, shipping_limit_date, price, freight_value FROM order_items),
order_item_checked AS (SELECT x.*, list_filter([CASE WHEN (item_id IS NOT NULL AND v_item_id IS NULL) OR (seller_id IS NOT NULL AND v_seller_id IS NULL) OR (shipping_limit_date IS NOT NULL AND v_shipping_limit_date IS NULL) OR (price IS NOT NULL AND v_price IS NULL) OR (freight_value IS NOT NULL AND v_freight_value IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) OR coalesce(length(rtrim(product_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_id IS NULL OR item_id IS NULL OR product_id IS NULL OR seller_id IS NULL OR price IS NULL OR freight_value IS NULL THEN 'not_null' END, CASE WHEN (order_id IS NULL OR item_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_valid pv WHERE pv.order_id = x.v_order_id)) OR (product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_valid pv WHERE pv.product_id = x.v_product_id)) OR (seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seller_valid pv WHERE pv.seller_id = x.v_seller_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_price < 0, false) OR coalesce(v_freight_value < 0, false) THEN 'non_negative' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.item_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.item_id AS INTEGER) END AS v_item_id, CASE WHEN length(c.product_id) > 255 THEN substr(c.product_id, 1, 255) ELSE c.product_id END AS v_product_id, CASE WHEN c.seller_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.seller_id AS INTEGER) END AS v_seller_id, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.shipping_limit_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_shipping_limit_date, TRY_CAST(round(TRY_CAST(CAST(c.price AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(19,2)) AS v_price, TRY_CAST(round(TRY_CAST(CAST(c.freight_value AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(19,2)) AS v_freight_value, count(*) OVER (PARTITION BY c.order_id, c.item_id) AS _pk_n FROM order_item_cand c) x),
order_item_valid AS (SELECT v_order_id AS order_id, v_item_id AS item_id, v_product_id AS product_id, v_seller_id AS seller_id, v_shipping_limit_date AS shipping_limit_date, v_price AS price, v_freight_value AS freight_value FROM order_item_checked WHERE len(failed_rules) = 0),
order_payment_cand AS (SELECT p.order_id, p.payment_sequential AS payment_seq, CAST(NULL AS INTEGER) AS order_item_id, t.payment_type_id, p.payment_installments AS installments, p.payment_value AS value FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments) p LEFT JOIN payment_type_cand t ON t.payment_type_code = p.payment_type),
order_payment_checked AS (SELECT x.*, list_filter([CASE WHEN (payment_seq IS NOT NULL AND v_payment_seq IS NULL) OR (order_item_id IS NOT NULL AND v_order_item_id IS NULL) OR (payment_type_id IS NOT NULL AND v_payment_type_id IS NULL) OR (installments IS NOT NULL AND v_installments IS NULL) OR (value IS NOT NULL AND v_value IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_id IS NULL OR payment_seq IS NULL OR value IS NULL THEN 'not_null' END, CASE WHEN (order_id IS NULL OR payment_seq IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_valid pv WHERE pv.order_id = x.v_order_id)) OR (payment_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_type_valid pv WHERE pv.payment_type_id = x.v_payment_type_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_installments < 0, false) OR coalesce(v_value < 0, false) THEN 'non_negative' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.payment_seq BETWEEN -2147483648 AND 2147483647 THEN CAST(c.payment_seq AS INTEGER) END AS v_payment_seq, CASE WHEN c.order_item_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.order_item_id AS INTEGER) END AS v_order_item_id, CASE WHEN c.payment_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.payment_type_id AS INTEGER) END AS v_payment_type_id, CASE WHEN c.installments BETWEEN -2147483648 AND 2147483647 THEN CAST(c.installments AS INTEGER) END AS v_installments, TRY_CAST(round(TRY_CAST(CAST(c.value AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(19,2)) AS v_value, count(*) OVER (PARTITION BY c.order_id, c.payment_seq) AS _pk_n FROM order_payment_cand c) x),
order_payment_valid AS (SELECT v_order_id AS order_id, v_payment_seq AS payment_seq, v_order_item_id AS order_item_id, v_payment_type_id AS payment_type_id, v_installments AS installments, v_value AS value FROM order_payment_checked WHERE len(failed_rules) = 0),
order_review_cand AS (SELECT DISTINCT review_id, order_id, review_score AS score, review_creation_date AS creation_date FROM order_reviews),
order_review_checked AS (SELECT x.*, list_filter([CASE WHEN (score IS NOT NULL AND v_score IS NULL) OR (creation_date IS NOT NULL AND v_creation_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(review_id, ' ')) > 255, false) OR coalesce(length(rtrim(order_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_id IS NULL OR score IS NULL THEN 'not_null' END, CASE WHEN (review_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_valid pv WHERE pv.order_id = x.v_order_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_score NOT BETWEEN 1 AND 5, false) THEN 'range' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.review_id) > 255 THEN substr(c.review_id, 1, 255) ELSE c.review_id END AS v_review_id, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.score BETWEEN -2147483648 AND 2147483647 THEN CAST(c.score AS INTEGER) END AS v_score, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.creation_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_creation_date, count(*) OVER (PARTITION BY c.review_id) AS _pk_n FROM order_review_cand c) x),
order_review_valid AS (SELECT v_review_id AS review_id, v_order_id AS order_id, v_score AS score, v_creation_date AS creation_date FROM order_review_checked WHERE len(failed_rules) = 0),
order_step_cand AS (SELECT CAST(row_number() OVER (ORDER BY s.order_id NULLS FIRST, s.order_status NULLS FIRST, s.creation_date NULLS FIRST) AS INTEGER) AS order_step_id, s.order_id, t.order_status_type_id, s.creation_date, CAST(NULL AS VARCHAR) AS comment FROM (SELECT order_id, order_status, coalesce(order_delivered_customer_date, order_delivered_carrier_date, order_approved_at, order_purchase_timestamp) AS creation_date FROM shop_orders UNION SELECT order_id, 'created', order_purchase_timestamp FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL UNION SELECT order_id, 'approved', order_approved_at FROM shop_orders WHERE order_approved_at IS NOT NULL UNION SELECT order_id, 'shipped', order_delivered_carrier_date FROM shop_orders WHERE order_delivered_carrier_date IS NOT NULL UNION SELECT order_id, 'delivered', order_delivered_customer_date FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL) s LEFT JOIN order_status_type_cand t ON t.order_status_type_code = s.order_status),
order_step_checked AS (SELECT x.*, list_filter([CASE WHEN (order_step_id IS NOT NULL AND v_order_step_id IS NULL) OR (order_status_type_id IS NOT NULL AND v_order_status_type_id IS NULL) OR (creation_date IS NOT NULL AND v_creation_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) OR coalesce(length(rtrim(comment, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_id IS NULL OR order_status_type_id IS NULL THEN 'not_null' END, CASE WHEN (order_step_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_valid pv WHERE pv.order_id = x.v_order_id)) OR (order_status_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status_type_valid pv WHERE pv.order_status_type_id = x.v_order_status_type_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.order_step_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.order_step_id AS INTEGER) END AS v_order_step_id, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.order_status_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.order_status_type_id AS INTEGER) END AS v_order_status_type_id, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.creation_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_creation_date, CASE WHEN length(c.comment) > 255 THEN substr(c.comment, 1, 255) ELSE c.comment END AS v_comment, count(*) OVER (PARTITION BY c.order_step_id) AS _pk_n FROM order_step_cand c) x),
order_step_valid AS (SELECT v_order_step_id AS order_step_id, v_order_id AS order_id, v_order_status_type_id AS order_status_type_id, v_creation_date AS creation_date, v_comment AS comment FROM order_step_checked WHERE len(failed_rules) = 0),
review_message_cand AS (SELECT CAST(row_number() OVER (ORDER BY review_id NULLS FIRST, message NULLS FIRST, creation_date NULLS FIRST) AS INTEGER) AS review_message_id, review_id, CAST(NULL AS VARCHAR) AS sender_role, message, creation_date FROM (SELECT DISTINCT review_id, review_comment_message AS message, review_creation_date AS creation_date FROM order_reviews WHERE review_comment_message IS NOT NULL)),
review_message_checked AS (SELECT x.*, list_filter([CASE WHEN (review_message_id IS NOT NULL AND v_review_message_id IS NULL) OR (creation_date IS NOT NULL AND v_creation_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(review_id, ' ')) > 255, false) OR coalesce(length(rtrim(sender_role, ' ')) > 255, false) OR coalesce(length(rtrim(message, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN review_id IS NULL THEN 'not_null' END, CASE WHEN (review_message_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (review_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_review_valid pv WHERE pv.review_id = x.v_review_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.review_message_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.review_message_id AS INTEGER) END AS v_review_message_id, CASE WHEN length(c.review_id) > 255 THEN substr(c.review_id, 1, 255) ELSE c.review_id END AS v_review_id, CASE WHEN length(c.sender_role) > 255 THEN substr(c.sender_role, 1, 255) ELSE c.sender_role END AS v_sender_role, CASE WHEN length(c.message) > 255 THEN substr(c.message, 1, 255) ELSE c.message END AS v_message, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.creation_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_creation_date, count(*) OVER (PARTITION BY c.review_message_id) AS _pk_n FROM review_message_cand c) x),
review_message_valid AS (SELECT v_review_message_id AS review_message_id, v_review_id AS review_id, v_sender_role AS sender_role, v_message AS message, v_creation_date AS creation_date FROM review_message_checked WHERE len(failed_rules) = 0)
SELECT 'location' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM location_checked
UNION ALL SELECT 'order_status_type' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM order_status_type_checked
UNION ALL SELECT 'payment_type' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM payment_type_checked
UNION ALL SELECT 'product_category' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM product_category_checked
UNION ALL SELECT 'origin' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM origin_checked
UNION ALL SELECT 'lead_type' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM lead_type_checked
UNION ALL SELECT 'customer' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM customer_checked
UNION ALL SELECT 'seller' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM seller_checked
UNION ALL SELECT 'product' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM product_checked
UNION ALL SELECT 'marketing_qualified_lead' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM marketing_qualified_lead_checked
UNION ALL SELECT 'orders' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM orders_checked
UNION ALL SELECT 'closed_deal' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM closed_deal_checked
UNION ALL SELECT 'order_item' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM order_item_checked
UNION ALL SELECT 'order_payment' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM order_payment_checked
UNION ALL SELECT 'order_review' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM order_review_checked
UNION ALL SELECT 'order_step' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM order_step_checked
UNION ALL SELECT 'review_message' AS table_name, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) AS self_valid_rows, count(*) FILTER (WHERE len(failed_rules) = 0) AS valid_rows, count(*) FILTER (WHERE len(list_filter(failed_rules, lambda r: r <> 'foreign_key')) = 0) - count(*) FILTER (WHERE len(failed_rules) = 0) AS lost_rows FROM review_message_checked
