-- Valid rows of the marketing_qualified_lead table: candidates meeting every rule, parents checked first.
WITH
origin_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS origin_id, code AS origin_code, CAST(NULL AS VARCHAR) AS origin_description FROM (SELECT DISTINCT origin AS code FROM lead_contacts WHERE origin IS NOT NULL)),
origin_checked AS (SELECT x.*, list_filter([CASE WHEN (origin_id IS NOT NULL AND v_origin_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(origin_code, ' ')) > 255, false) OR coalesce(length(rtrim(origin_description, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN origin_code IS NULL THEN 'not_null' END, CASE WHEN (origin_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (origin_code IS NOT NULL AND _uq_n_origin_code > 1) THEN 'unique' END, CASE WHEN coalesce(origin_code <> lower(origin_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.origin_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.origin_id AS INTEGER) END AS v_origin_id, CASE WHEN length(c.origin_code) > 255 THEN substr(c.origin_code, 1, 255) ELSE c.origin_code END AS v_origin_code, CASE WHEN length(c.origin_description) > 255 THEN substr(c.origin_description, 1, 255) ELSE c.origin_description END AS v_origin_description, count(*) OVER (PARTITION BY c.origin_id) AS _pk_n, count(*) OVER (PARTITION BY c.origin_code) AS _uq_n_origin_code FROM origin_cand c) x),
origin_valid AS (SELECT v_origin_id AS origin_id, v_origin_code AS origin_code, v_origin_description AS origin_description FROM origin_checked WHERE len(failed_rules) = 0),
marketing_qualified_lead_cand AS (SELECT l.mql_id, l.first_contact_date, l.landing_page_id, o.origin_id FROM (SELECT DISTINCT mql_id, first_contact_date, landing_page_id, origin FROM lead_contacts) l LEFT JOIN origin_cand o ON o.origin_code = l.origin),
marketing_qualified_lead_checked AS (SELECT x.*, list_filter([CASE WHEN (first_contact_date IS NOT NULL AND v_first_contact_date IS NULL) OR (landing_page_id IS NOT NULL AND v_landing_page_id IS NULL) OR (origin_id IS NOT NULL AND v_origin_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(mql_id, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN first_contact_date IS NULL THEN 'not_null' END, CASE WHEN (mql_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN (origin_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM origin_valid pv WHERE pv.origin_id = x.v_origin_id)) THEN 'foreign_key' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN length(c.mql_id) > 255 THEN substr(c.mql_id, 1, 255) ELSE c.mql_id END AS v_mql_id, CASE WHEN c.first_contact_date BETWEEN -2147483648 AND 2147483647 THEN CAST(c.first_contact_date AS INTEGER) END AS v_first_contact_date, CASE WHEN c.landing_page_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.landing_page_id AS INTEGER) END AS v_landing_page_id, CASE WHEN c.origin_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.origin_id AS INTEGER) END AS v_origin_id, count(*) OVER (PARTITION BY c.mql_id) AS _pk_n FROM marketing_qualified_lead_cand c) x),
marketing_qualified_lead_valid AS (SELECT v_mql_id AS mql_id, v_first_contact_date AS first_contact_date, v_landing_page_id AS landing_page_id, v_origin_id AS origin_id FROM marketing_qualified_lead_checked WHERE len(failed_rules) = 0)
SELECT * FROM marketing_qualified_lead_valid
