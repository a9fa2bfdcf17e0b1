-- Valid rows of the payment_type table: candidates meeting every rule, parents checked first.
WITH
payment_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS payment_type_id, code AS payment_type_code, CAST(NULL AS VARCHAR) AS payment_type_description FROM (SELECT DISTINCT payment_type AS code FROM order_payments WHERE payment_type IS NOT NULL)),
payment_type_checked AS (SELECT x.*, list_filter([CASE WHEN (payment_type_id IS NOT NULL AND v_payment_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(payment_type_code, ' ')) > 255, false) OR coalesce(length(rtrim(payment_type_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN payment_type_code IS NULL THEN 'not_null' END, CASE WHEN (payment_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (payment_type_code IS NOT NULL AND _uq_n_payment_type_code > 1) THEN 'unique' END, CASE WHEN coalesce(payment_type_code <> lower(payment_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.payment_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.payment_type_id AS INTEGER) END AS v_payment_type_id, CASE WHEN length(c.payment_type_code) > 255 THEN substr(c.payment_type_code, 1, 255) ELSE c.payment_type_code END AS v_payment_type_code, CASE WHEN length(c.payment_type_description) > 255 THEN substr(c.payment_type_description, 1, 255) ELSE c.payment_type_description END AS v_payment_type_description, count(*) OVER (PARTITION BY c.payment_type_id) AS _pk_n, count(*) OVER (PARTITION BY c.payment_type_code) AS _uq_n_payment_type_code FROM payment_type_cand c) x),
payment_type_valid AS (SELECT v_payment_type_id AS payment_type_id, v_payment_type_code AS payment_type_code, v_payment_type_description AS payment_type_description FROM payment_type_checked WHERE len(failed_rules) = 0)
SELECT * FROM payment_type_valid
