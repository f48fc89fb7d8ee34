-- The sales fact with all columns of its product and its place.
SELECT * FROM fct_sales JOIN dim_product USING (product_code) JOIN dim_region USING (region_code)
