-- Valid rows of the order_payment table: candidates meeting every rule, parents checked first.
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
customer_cand AS (SELECT DISTINCT customer_id, location_id FROM buyers),
customer_checked AS (SELECT x.*, list_filter([CASE WHEN (customer_id IS NOT NULL AND v_customer_id IS NULL) OR (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN location_id IS NULL THEN 'not_null' END, CASE WHEN (customer_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_valid pv WHERE pv.location_id = x.v_location_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.customer_id AS INTEGER) END AS v_customer_id, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, count(*) OVER (PARTITION BY c.customer_id) AS _pk_n FROM customer_cand c) x),
customer_valid AS (SELECT v_customer_id AS customer_id, v_location_id AS location_id FROM customer_checked WHERE len(failed_rules) = 0),
orders_cand AS (SELECT o.order_id, o.customer_id, s.order_status_type_id AS status_id, o.order_purchase_timestamp AS purchase_timestamp, o.order_estimated_delivery_date AS estimated_delivery_date FROM (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date FROM shop_orders) o LEFT JOIN order_status_type_cand s ON s.order_status_type_code = o.order_status),
orders_checked AS (SELECT x.*, list_filter([CASE WHEN (customer_id IS NOT NULL AND v_customer_id IS NULL) OR (status_id IS NOT NULL AND v_status_id IS NULL) OR (purchase_timestamp IS NOT NULL AND v_purchase_timestamp IS NULL) OR (estimated_delivery_date IS NOT NULL AND v_estimated_delivery_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN customer_id IS NULL THEN 'not_null' END, CASE WHEN (order_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customer_valid pv WHERE pv.customer_id = x.v_customer_id)) OR (status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_status_type_valid pv WHERE pv.order_status_type_id = x.v_status_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.customer_id AS INTEGER) END AS v_customer_id, CASE WHEN c.status_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.status_id AS INTEGER) END AS v_status_id, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.purchase_timestamp, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_purchase_timestamp, (SELECT CASE WHEN q.y <> '' AND TRY_CAST(q.s AS INTEGER) < 60 AND TRY_CAST(q.mi AS INTEGER) < 60 AND TRY_CAST(q.h AS INTEGER) < 24 THEN try_strptime(q.y || '-' || lpad(q.mo, 2, '0') || '-' || lpad(q.d, 2, '0') || ' ' || lpad(q.h, 2, '0') || ':' || lpad(q.mi, 2, '0') || ':' || lpad(q.s, 2, '0'), '%Y-%m-%d %H:%M:%S') END FROM (SELECT UNNEST([regexp_extract(c.estimated_delivery_date, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y','mo','d','h','mi','s'])]) AS q)) AS v_estimated_delivery_date, count(*) OVER (PARTITION BY c.order_id) AS _pk_n FROM orders_cand c) x),
orders_valid AS (SELECT v_order_id AS order_id, v_customer_id AS customer_id, v_status_id AS status_id, v_purchase_timestamp AS purchase_timestamp, v_estimated_delivery_date AS estimated_delivery_date FROM orders_checked WHERE len(failed_rules) = 0),
order_payment_cand AS (SELECT p.order_id, p.payment_sequential AS payment_seq, CAST(NULL AS INTEGER) AS order_item_id, t.payment_type_id, p.payment_installments AS installments, p.payment_value AS value FROM (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value FROM order_payments) p LEFT JOIN payment_type_cand t ON t.payment_type_code = p.payment_type),
order_payment_checked AS (SELECT x.*, list_filter([CASE WHEN (payment_seq IS NOT NULL AND v_payment_seq IS NULL) OR (order_item_id IS NOT NULL AND v_order_item_id IS NULL) OR (payment_type_id IS NOT NULL AND v_payment_type_id IS NULL) OR (installments IS NOT NULL AND v_installments IS NULL) OR (value IS NOT NULL AND v_value IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_id IS NULL OR payment_seq IS NULL OR value IS NULL THEN 'not_null' END, CASE WHEN (order_id IS NULL OR payment_seq IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_valid pv WHERE pv.order_id = x.v_order_id)) OR (payment_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM payment_type_valid pv WHERE pv.payment_type_id = x.v_payment_type_id)) THEN 'foreign_key' END, CASE WHEN coalesce(v_installments < 0, false) OR coalesce(v_value < 0, false) THEN 'non_negative' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.order_id) > 255 THEN substr(c.order_id, 1, 255) ELSE c.order_id END AS v_order_id, CASE WHEN c.payment_seq BETWEEN -2147483648 AND 2147483647 THEN CAST(c.payment_seq AS INTEGER) END AS v_payment_seq, CASE WHEN c.order_item_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.order_item_id AS INTEGER) END AS v_order_item_id, CASE WHEN c.payment_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.payment_type_id AS INTEGER) END AS v_payment_type_id, CASE WHEN c.installments BETWEEN -2147483648 AND 2147483647 THEN CAST(c.installments AS INTEGER) END AS v_installments, TRY_CAST(round(TRY_CAST(CAST(c.value AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(19,2)) AS v_value, count(*) OVER (PARTITION BY c.order_id, c.payment_seq) AS _pk_n FROM order_payment_cand c) x),
order_payment_valid AS (SELECT v_order_id AS order_id, v_payment_seq AS payment_seq, v_order_item_id AS order_item_id, v_payment_type_id AS payment_type_id, v_installments AS installments, v_value AS value FROM order_payment_checked WHERE len(failed_rules) = 0)
SELECT * FROM order_payment_valid
