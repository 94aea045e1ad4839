SELECT * FROM product_months
