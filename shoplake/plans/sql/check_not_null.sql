-- NULL counts of every required column.
select 'not_null:silver_customer.customer_id' as check_id, 'silver_customer' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as failing_rows from silver_customer
union all
select 'not_null:silver_product.product_code' as check_id, 'silver_product' as table_name, 'product_code' as column_name, count(*) filter (where product_code is null) as failing_rows from silver_product
union all
select 'not_null:silver_region.region_code' as check_id, 'silver_region' as table_name, 'region_code' as column_name, count(*) filter (where region_code is null) as failing_rows from silver_region
union all
select 'not_null:silver_sales.row_id' as check_id, 'silver_sales' as table_name, 'row_id' as column_name, count(*) filter (where row_id is null) as failing_rows from silver_sales
union all
select 'not_null:silver_sales.order_id' as check_id, 'silver_sales' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null) as failing_rows from silver_sales
union all
select 'not_null:silver_sales.order_date' as check_id, 'silver_sales' as table_name, 'order_date' as column_name, count(*) filter (where order_date is null) as failing_rows from silver_sales
union all
select 'not_null:silver_sales.customer_id' as check_id, 'silver_sales' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as failing_rows from silver_sales
union all
select 'not_null:dim_customer.customer_id' as check_id, 'dim_customer' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as failing_rows from dim_customer
union all
select 'not_null:dim_product.product_code' as check_id, 'dim_product' as table_name, 'product_code' as column_name, count(*) filter (where product_code is null) as failing_rows from dim_product
union all
select 'not_null:dim_region.region_code' as check_id, 'dim_region' as table_name, 'region_code' as column_name, count(*) filter (where region_code is null) as failing_rows from dim_region
union all
select 'not_null:dim_date.date_day' as check_id, 'dim_date' as table_name, 'date_day' as column_name, count(*) filter (where date_day is null) as failing_rows from dim_date
union all
select 'not_null:fct_sales.row_id' as check_id, 'fct_sales' as table_name, 'row_id' as column_name, count(*) filter (where row_id is null) as failing_rows from fct_sales
union all
select 'not_null:fct_sales.order_id' as check_id, 'fct_sales' as table_name, 'order_id' as column_name, count(*) filter (where order_id is null) as failing_rows from fct_sales
union all
select 'not_null:fct_sales.order_date' as check_id, 'fct_sales' as table_name, 'order_date' as column_name, count(*) filter (where order_date is null) as failing_rows from fct_sales
union all
select 'not_null:mart_sales_daily.order_date' as check_id, 'mart_sales_daily' as table_name, 'order_date' as column_name, count(*) filter (where order_date is null) as failing_rows from mart_sales_daily
union all
select 'not_null:mart_sales_daily.order_count' as check_id, 'mart_sales_daily' as table_name, 'order_count' as column_name, count(*) filter (where order_count is null) as failing_rows from mart_sales_daily
union all
select 'not_null:mart_sales_daily.revenue' as check_id, 'mart_sales_daily' as table_name, 'revenue' as column_name, count(*) filter (where revenue is null) as failing_rows from mart_sales_daily
union all
select 'not_null:mart_sales_monthly.month_start' as check_id, 'mart_sales_monthly' as table_name, 'month_start' as column_name, count(*) filter (where month_start is null) as failing_rows from mart_sales_monthly
union all
select 'not_null:mart_sales_monthly.revenue' as check_id, 'mart_sales_monthly' as table_name, 'revenue' as column_name, count(*) filter (where revenue is null) as failing_rows from mart_sales_monthly
union all
select 'not_null:mart_sales_monthly.profit' as check_id, 'mart_sales_monthly' as table_name, 'profit' as column_name, count(*) filter (where profit is null) as failing_rows from mart_sales_monthly
union all
select 'not_null:mart_customer_360.customer_id' as check_id, 'mart_customer_360' as table_name, 'customer_id' as column_name, count(*) filter (where customer_id is null) as failing_rows from mart_customer_360
union all
select 'not_null:mart_customer_360.lifetime_revenue' as check_id, 'mart_customer_360' as table_name, 'lifetime_revenue' as column_name, count(*) filter (where lifetime_revenue is null) as failing_rows from mart_customer_360
union all
select 'not_null:mart_customer_360.order_count' as check_id, 'mart_customer_360' as table_name, 'order_count' as column_name, count(*) filter (where order_count is null) as failing_rows from mart_customer_360
union all
select 'not_null:mart_product_performance.product_code' as check_id, 'mart_product_performance' as table_name, 'product_code' as column_name, count(*) filter (where product_code is null) as failing_rows from mart_product_performance
union all
select 'not_null:mart_product_performance.revenue' as check_id, 'mart_product_performance' as table_name, 'revenue' as column_name, count(*) filter (where revenue is null) as failing_rows from mart_product_performance
union all
select 'not_null:mart_product_performance.units_sold' as check_id, 'mart_product_performance' as table_name, 'units_sold' as column_name, count(*) filter (where units_sold is null) as failing_rows from mart_product_performance
union all
select 'not_null:mart_region_performance.region_code' as check_id, 'mart_region_performance' as table_name, 'region_code' as column_name, count(*) filter (where region_code is null) as failing_rows from mart_region_performance
union all
select 'not_null:mart_region_performance.revenue' as check_id, 'mart_region_performance' as table_name, 'revenue' as column_name, count(*) filter (where revenue is null) as failing_rows from mart_region_performance
union all
select 'not_null:mart_region_performance.order_count' as check_id, 'mart_region_performance' as table_name, 'order_count' as column_name, count(*) filter (where order_count is null) as failing_rows from mart_region_performance
