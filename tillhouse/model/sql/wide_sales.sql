-- The wide fact: priced orders with the names of customer, product, supplier and store.
-- Uses: model/priced_orders, model/customers, model/suppliers, model/stores
SELECT order_id, order_date, customer_id, customer_name, gender, product_id, product_name, supplier_name,
       store_id, store_name, quantity, total_sale
FROM priced_orders
LEFT JOIN customers USING (customer_id)
LEFT JOIN suppliers USING (supplier_id)
LEFT JOIN stores USING (store_id)
