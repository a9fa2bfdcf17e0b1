-- Valid rows of the customer table: candidates meeting every rule, parents checked first.
WITH
location_cand AS (SELECT DISTINCT location_id, city, state FROM geo_points),
location_checked AS (SELECT x.*, list_filter([CASE WHEN (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(city, ' ')) > 50, false) OR coalesce(length(rtrim(state, ' ')) > 50, false) THEN 'max_length' END, CASE WHEN city IS NULL OR state IS NULL THEN 'not_null' END, CASE WHEN (location_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN coalesce(city <> lower(city), false) OR coalesce(state <> lower(state), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, CASE WHEN length(c.city) > 50 THEN substr(c.city, 1, 50) ELSE c.city END AS v_city, CASE WHEN length(c.state) > 50 THEN substr(c.state, 1, 50) ELSE c.state END AS v_state, count(*) OVER (PARTITION BY c.location_id) AS _pk_n FROM location_cand c) x),
location_valid AS (SELECT v_location_id AS location_id, v_city AS city, v_state AS state FROM location_checked WHERE len(failed_rules) = 0),
customer_cand AS (SELECT DISTINCT customer_id, location_id FROM buyers),
customer_checked AS (SELECT x.*, list_filter([CASE WHEN (customer_id IS NOT NULL AND v_customer_id IS NULL) OR (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN location_id IS NULL THEN 'not_null' END, CASE WHEN (customer_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_valid pv WHERE pv.location_id = x.v_location_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.customer_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.customer_id AS INTEGER) END AS v_customer_id, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, count(*) OVER (PARTITION BY c.customer_id) AS _pk_n FROM customer_cand c) x),
customer_valid AS (SELECT v_customer_id AS customer_id, v_location_id AS location_id FROM customer_checked WHERE len(failed_rules) = 0)
SELECT * FROM customer_valid
