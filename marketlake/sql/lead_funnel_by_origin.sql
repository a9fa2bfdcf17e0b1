-- Leads, won leads, sellers and their revenue per lead origin in lower case.
WITH leads AS (SELECT DISTINCT mql_id, lower(origin) AS origin FROM lead_contacts),
won AS (SELECT DISTINCT origin, mql_id, seller_id FROM leads JOIN won_deals USING (mql_id)),
sales AS (SELECT seller_id, sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(19,2))) AS revenue FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT origin, count(DISTINCT mql_id) AS leads,
  (SELECT count(DISTINCT mql_id) FROM won w WHERE w.origin IS NOT DISTINCT FROM l.origin) AS won_leads,
  (SELECT count(DISTINCT seller_id) FROM won w WHERE w.origin IS NOT DISTINCT FROM l.origin) AS sellers,
  coalesce((SELECT sum(revenue) FROM sales WHERE seller_id IN (SELECT seller_id FROM won w WHERE w.origin IS NOT DISTINCT FROM l.origin)), 0) AS revenue
FROM leads l GROUP BY origin
