-- Rows and latest load of each silver table.
select 'silver_customer' as table_name, count(*) as row_count, max(load_id) as latest_load_id from silver_customer
union all select 'silver_product', count(*), max(load_id) from silver_product
union all select 'silver_region', count(*), max(load_id) from silver_region
union all select 'silver_sales', count(*), max(load_id) from silver_sales
