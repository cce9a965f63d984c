SELECT product_category, revenue_model FROM products
