-- Rows and distinct loads landed per source table.
select 'ecom_sales' as table_name, count(*) as row_count, count(distinct _load_id) as distinct_loads from ecom_sales
union all select 'ecom_customer', count(*), count(distinct _load_id) from ecom_customer
union all select 'ecom_product', count(*), count(distinct _load_id) from ecom_product
union all select 'ecom_region', count(*), count(distinct _load_id) from ecom_region
