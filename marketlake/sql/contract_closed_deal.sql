-- Valid rows of the closed_deal table: candidates meeting every rule, parents checked first.
WITH
location_cand AS (SELECT DISTINCT location_id, city, state FROM geo_points),
location_checked AS (SELECT x.*, list_filter([CASE WHEN (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(city, ' ')) > 50, false) OR coalesce(length(rtrim(state, ' ')) > 50, false) THEN 'max_length' END, CASE WHEN city IS NULL OR state IS NULL THEN 'not_null' END, CASE WHEN (location_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN coalesce(city <> lower(city), false) OR coalesce(state <> lower(state), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, CASE WHEN length(c.city) > 50 THEN substr(c.city, 1, 50) ELSE c.city END AS v_city, CASE WHEN length(c.state) > 50 THEN substr(c.state, 1, 50) ELSE c.state END AS v_state, count(*) OVER (PARTITION BY c.location_id) AS _pk_n FROM location_cand c) x),
location_valid AS (SELECT v_location_id AS location_id, v_city AS city, v_state AS state FROM location_checked WHERE len(failed_rules) = 0),
origin_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS origin_id, code AS origin_code, CAST(NULL AS VARCHAR) AS origin_description FROM (SELECT DISTINCT origin AS code FROM lead_contacts WHERE origin IS NOT NULL)),
origin_checked AS (SELECT x.*, list_filter([CASE WHEN (origin_id IS NOT NULL AND v_origin_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(origin_code, ' ')) > 255, false) OR coalesce(length(rtrim(origin_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN origin_code IS NULL THEN 'not_null' END, CASE WHEN (origin_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (origin_code IS NOT NULL AND _uq_n_origin_code > 1) THEN 'unique' END, CASE WHEN coalesce(origin_code <> lower(origin_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.origin_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.origin_id AS INTEGER) END AS v_origin_id, CASE WHEN length(c.origin_code) > 255 THEN substr(c.origin_code, 1, 255) ELSE c.origin_code END AS v_origin_code, CASE WHEN length(c.origin_description) > 255 THEN substr(c.origin_description, 1, 255) ELSE c.origin_description END AS v_origin_description, count(*) OVER (PARTITION BY c.origin_id) AS _pk_n, count(*) OVER (PARTITION BY c.origin_code) AS _uq_n_origin_code FROM origin_cand c) x),
origin_valid AS (SELECT v_origin_id AS origin_id, v_origin_code AS origin_code, v_origin_description AS origin_description FROM origin_checked WHERE len(failed_rules) = 0),
lead_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS lead_type_id, code AS lead_type_code, CAST(NULL AS VARCHAR) AS lead_type_description FROM (SELECT DISTINCT lead_type AS code FROM won_deals WHERE lead_type IS NOT NULL)),
lead_type_checked AS (SELECT x.*, list_filter([CASE WHEN (lead_type_id IS NOT NULL AND v_lead_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(lead_type_code, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN lead_type_code IS NULL THEN 'not_null' END, CASE WHEN (lead_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN coalesce(lead_type_code <> lower(lead_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.lead_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.lead_type_id AS INTEGER) END AS v_lead_type_id, CASE WHEN length(c.lead_type_code) > 255 THEN substr(c.lead_type_code, 1, 255) ELSE c.lead_type_code END AS v_lead_type_code, c.lead_type_description AS v_lead_type_description, count(*) OVER (PARTITION BY c.lead_type_id) AS _pk_n FROM lead_type_cand c) x),
lead_type_valid AS (SELECT v_lead_type_id AS lead_type_id, v_lead_type_code AS lead_type_code, v_lead_type_description AS lead_type_description FROM lead_type_checked WHERE len(failed_rules) = 0),
seller_cand AS (SELECT DISTINCT seller_id, location_id FROM merchants),
seller_checked AS (SELECT x.*, list_filter([CASE WHEN (seller_id IS NOT NULL AND v_seller_id IS NULL) OR (location_id IS NOT NULL AND v_location_id IS NULL) THEN 'type' END, CASE WHEN location_id IS NULL THEN 'not_null' END, CASE WHEN (seller_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (location_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM location_valid pv WHERE pv.location_id = x.v_location_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.seller_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.seller_id AS INTEGER) END AS v_seller_id, CASE WHEN c.location_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.location_id AS INTEGER) END AS v_location_id, count(*) OVER (PARTITION BY c.seller_id) AS _pk_n FROM seller_cand c) x),
seller_valid AS (SELECT v_seller_id AS seller_id, v_location_id AS location_id FROM seller_checked WHERE len(failed_rules) = 0),
marketing_qualified_lead_cand AS (SELECT l.mql_id, l.first_contact_date, l.landing_page_id, o.origin_id FROM (SELECT DISTINCT mql_id, first_contact_date, landing_page_id, origin FROM lead_contacts) l LEFT JOIN origin_cand o ON o.origin_code = l.origin),
marketing_qualified_lead_checked AS (SELECT x.*, list_filter([CASE WHEN (first_contact_date IS NOT NULL AND v_first_contact_date IS NULL) OR (landing_page_id IS NOT NULL AND v_landing_page_id IS NULL) OR (origin_id IS NOT NULL AND v_origin_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(mql_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN first_contact_date IS NULL THEN 'not_null' END, CASE WHEN (mql_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (origin_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM origin_valid pv WHERE pv.origin_id = x.v_origin_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.mql_id) > 255 THEN substr(c.mql_id, 1, 255) ELSE c.mql_id END AS v_mql_id, CASE WHEN c.first_contact_date BETWEEN -2147483648 AND 2147483647 THEN CAST(c.first_contact_date AS INTEGER) END AS v_first_contact_date, CASE WHEN c.landing_page_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.landing_page_id AS INTEGER) END AS v_landing_page_id, CASE WHEN c.origin_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.origin_id AS INTEGER) END AS v_origin_id, count(*) OVER (PARTITION BY c.mql_id) AS _pk_n FROM marketing_qualified_lead_cand c) x),
marketing_qualified_lead_valid AS (SELECT v_mql_id AS mql_id, v_first_contact_date AS first_contact_date, v_landing_page_id AS landing_page_id, v_origin_id AS origin_id FROM marketing_qualified_lead_checked WHERE len(failed_rules) = 0),
closed_deal_cand AS (SELECT d.mql_id, t.lead_type_id, d.seller_id, d.won_date, d.business_segment FROM (SELECT DISTINCT mql_id, seller_id, lead_type, business_segment, won_date FROM won_deals) d LEFT JOIN lead_type_cand t ON t.lead_type_code = d.lead_type),
closed_deal_checked AS (SELECT x.*, list_filter([CASE WHEN (lead_type_id IS NOT NULL AND v_lead_type_id IS NULL) OR (seller_id IS NOT NULL AND v_seller_id IS NULL) OR (won_date IS NOT NULL AND v_won_date IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(mql_id, ' ')) > 255, false) OR coalesce(length(rtrim(business_segment, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN mql_id IS NULL OR seller_id IS NULL OR won_date IS NULL THEN 'not_null' END, CASE WHEN (mql_id IS NULL OR seller_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (mql_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM marketing_qualified_lead_valid pv WHERE pv.mql_id = x.v_mql_id)) OR (lead_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lead_type_valid pv WHERE pv.lead_type_id = x.v_lead_type_id)) OR (seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seller_valid pv WHERE pv.seller_id = x.v_seller_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.mql_id) > 255 THEN substr(c.mql_id, 1, 255) ELSE c.mql_id END AS v_mql_id, CASE WHEN c.lead_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.lead_type_id AS INTEGER) END AS v_lead_type_id, CASE WHEN c.seller_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.seller_id AS INTEGER) END AS v_seller_id, CASE WHEN c.won_date BETWEEN -2147483648 AND 2147483647 THEN CAST(c.won_date AS INTEGER) END AS v_won_date, CASE WHEN length(c.business_segment) > 255 THEN substr(c.business_segment, 1, 255) ELSE c.business_segment END AS v_business_segment, count(*) OVER (PARTITION BY c.mql_id, c.seller_id) AS _pk_n FROM closed_deal_cand c) x),
closed_deal_valid AS (SELECT v_mql_id AS mql_id, v_lead_type_id AS lead_type_id, v_seller_id AS seller_id, v_won_date AS won_date, v_business_segment AS business_segment FROM closed_deal_checked WHERE len(failed_rules) = 0)
SELECT * FROM closed_deal_valid
