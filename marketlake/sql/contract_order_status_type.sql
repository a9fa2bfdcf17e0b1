-- Valid rows of the order_status_type table: candidates meeting every rule, parents checked first.
WITH
order_status_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS order_status_type_id, code AS order_status_type_code, CAST(NULL AS VARCHAR) AS order_status_type_description FROM (SELECT DISTINCT order_status AS code FROM shop_orders WHERE order_status IS NOT NULL)),
order_status_type_checked AS (SELECT x.*, list_filter([CASE WHEN (order_status_type_id IS NOT NULL AND v_order_status_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(order_status_type_code, ' ')) > 255, false) OR coalesce(length(rtrim(order_status_type_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN order_status_type_code IS NULL THEN 'not_null' END, CASE WHEN (order_status_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (order_status_type_code IS NOT NULL AND _uq_n_order_status_type_code > 1) THEN 'unique' END, CASE WHEN coalesce(order_status_type_code <> lower(order_status_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.order_status_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.order_status_type_id AS INTEGER) END AS v_order_status_type_id, CASE WHEN length(c.order_status_type_code) > 255 THEN substr(c.order_status_type_code, 1, 255) ELSE c.order_status_type_code END AS v_order_status_type_code, CASE WHEN length(c.order_status_type_description) > 255 THEN substr(c.order_status_type_description, 1, 255) ELSE c.order_status_type_description END AS v_order_status_type_description, count(*) OVER (PARTITION BY c.order_status_type_id) AS _pk_n, count(*) OVER (PARTITION BY c.order_status_type_code) AS _uq_n_order_status_type_code FROM order_status_type_cand c) x),
order_status_type_valid AS (SELECT v_order_status_type_id AS order_status_type_id, v_order_status_type_code AS order_status_type_code, v_order_status_type_description AS order_status_type_description FROM order_status_type_checked WHERE len(failed_rules) = 0)
SELECT * FROM order_status_type_valid
