-- Fact lines with product and region attributes.
select s.*, p.product_name, p.category, p.subcategory,
       r.city, r.country, r.region, r.market, r.country_latitude, r.country_longitude
from fct_sales s
left join dim_product p on s.product_code = p.product_code
left join dim_region r on s.region_code = r.region_code
