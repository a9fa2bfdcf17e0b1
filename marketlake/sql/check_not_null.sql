-- Missing required values of order lines, one row per row and column.
SELECT order_id, order_item_id, 'order_id' AS column_name FROM order_items WHERE order_id IS NULL
UNION ALL SELECT order_id, order_item_id, 'order_item_id' FROM order_items WHERE order_item_id IS NULL
UNION ALL SELECT order_id, order_item_id, 'product_id' FROM order_items WHERE product_id IS NULL
UNION ALL SELECT order_id, order_item_id, 'seller_id' FROM order_items WHERE seller_id IS NULL
UNION ALL SELECT order_id, order_item_id, 'price' FROM order_items WHERE price IS NULL
UNION ALL SELECT order_id, order_item_id, 'freight_value' FROM order_items WHERE freight_value IS NULL
