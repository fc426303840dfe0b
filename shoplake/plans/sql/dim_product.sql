-- Product dimension with the unknown member.
select product_code, product_name, category, subcategory from silver_product
union all
select 'UNKNOWN', 'Unknown product', 'Unknown', 'Unknown'
