SELECT avg(error * error) AS mse
FROM (SELECT price_pkr - avg(price_pkr) OVER (PARTITION BY product_category) AS error FROM master)
