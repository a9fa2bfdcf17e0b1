-- Valid rows of the lead_type table: candidates meeting every rule, parents checked first.
WITH
lead_type_cand AS (SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS lead_type_id, code AS lead_type_code, CAST(NULL AS VARCHAR) AS lead_type_description FROM (SELECT DISTINCT lead_type AS code FROM won_deals WHERE lead_type IS NOT NULL)),
lead_type_checked AS (SELECT x.*, list_filter([CASE WHEN (lead_type_id IS NOT NULL AND v_lead_type_id IS NULL) THEN 'type' END, CASE WHEN coalesce(length(rtrim(lead_type_code, ' ')) > 255, false) THEN 'max_length' END, CASE WHEN lead_type_code IS NULL THEN 'not_null' END, CASE WHEN (lead_type_id IS NULL OR _pk_n > 1) THEN 'primary_key' END, CASE WHEN coalesce(lead_type_code <> lower(lead_type_code), false) THEN 'lowercase' END], lambda r: r IS NOT NULL) AS failed_rules FROM (SELECT c.*, CASE WHEN c.lead_type_id BETWEEN -2147483648 AND 2147483647 THEN CAST(c.lead_type_id AS INTEGER) END AS v_lead_type_id, CASE WHEN length(c.lead_type_code) > 255 THEN substr(c.lead_type_code, 1, 255) ELSE c.lead_type_code END AS v_lead_type_code, c.lead_type_description AS v_lead_type_description, count(*) OVER (PARTITION BY c.lead_type_id) AS _pk_n FROM lead_type_cand c) x),
lead_type_valid AS (SELECT v_lead_type_id AS lead_type_id, v_lead_type_code AS lead_type_code, v_lead_type_description AS lead_type_description FROM lead_type_checked WHERE len(failed_rules) = 0)
SELECT * FROM lead_type_valid
