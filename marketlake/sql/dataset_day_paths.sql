-- Object keys of every dataset slice in both layouts.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
names AS (SELECT * FROM (VALUES ('orders'), ('order-reviews'), ('order-items'), ('order-payments'), ('customers'), ('sellers'), ('products')) v(dataset)),
grid AS (SELECT n.dataset, d.purchase_date FROM names n CROSS JOIN (SELECT DISTINCT purchase_date FROM dated) d)
SELECT dataset, purchase_date,
  dataset || '/' || lpad(CAST(year(purchase_date) AS VARCHAR), 4, '0') || '/' || lpad(CAST(month(purchase_date) AS VARCHAR), 2, '0') || '/' || lpad(CAST(day(purchase_date) AS VARCHAR), 2, '0') || '/' || dataset || '.parquet' AS dataset_first_path,
  lpad(CAST(year(purchase_date) AS VARCHAR), 4, '0') || '/' || lpad(CAST(month(purchase_date) AS VARCHAR), 2, '0') || '/' || lpad(CAST(day(purchase_date) AS VARCHAR), 2, '0') || '/' || dataset || '.parquet' AS day_first_path
FROM grid
