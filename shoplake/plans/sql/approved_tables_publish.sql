-- Row counts of the eight tables open to analysts.
select 'dim_date' as table_name, count(*) as row_count from dim_date
union all select 'dim_product', count(*) from dim_product
union all select 'dim_region', count(*) from dim_region
union all select 'fct_sales', count(*) from fct_sales
union all select 'mart_sales_daily', count(*) from mart_sales_daily
union all select 'mart_sales_monthly', count(*) from mart_sales_monthly
union all select 'mart_product_performance', count(*) from mart_product_performance
union all select 'mart_region_performance', count(*) from mart_region_performance
