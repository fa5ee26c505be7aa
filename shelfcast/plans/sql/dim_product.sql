SELECT stock_code, description FROM product_names
