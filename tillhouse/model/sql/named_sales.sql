-- The sales that have a product, a supplier and a store, with the names of all three.
-- Uses: model/sales, model/products, model/suppliers, model/stores
SELECT sales.*, product_name, supplier_id, supplier_name, store_name
FROM sales
JOIN stores USING (store_id)
JOIN (SELECT product_id, product_name, supplier_id FROM products) USING (product_id)
JOIN suppliers USING (supplier_id)
