SELECT * REPLACE (if(NOT isnan(price_pkr), price_pkr, 0) AS price_pkr) FROM revenue_rows
