-- Order lines naming a product that the catalog does not hold.
SELECT order_id, order_item_id, product_id FROM order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM catalog_products p WHERE p.product_id = i.product_id)
