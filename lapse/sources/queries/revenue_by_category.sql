-- Delivered revenue and orders per product category, by its English name. Repeated export
-- rows count once; items without a translated category are in the row with a null name.
-- Runs as written in Spark SQL over the tables registered by name.
SELECT t.product_category_name_english AS category,
       count(DISTINCT o.order_id) AS orders,
       cast(sum(i.price + i.freight_value) AS decimal(21,2)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders WHERE order_status = 'delivered') o
JOIN (SELECT DISTINCT * FROM order_items) i ON i.order_id = o.order_id
LEFT JOIN products p ON p.product_id = i.product_id
LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
GROUP BY 1
