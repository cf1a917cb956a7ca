-- How many transactions there are, and how many do and do not have a product.
-- Uses: model/products
SELECT count(*) AS total, count(product_price) AS joined, total - joined AS unmatched
FROM staging_transactions
LEFT JOIN products USING (product_id)
