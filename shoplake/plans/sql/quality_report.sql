-- Failure count, severity and status of every check.
select c.check_id, c.table_name, c.kind, c.severity,
       cast(coalesce(f.failures, 0) as bigint) as failures,
       case when coalesce(f.failures, 0) = 0 then 'pass' when c.severity = 'warn' then 'warn' else 'fail' end as status
from (values
    ('not_null:silver_customer.customer_id', 'silver_customer', 'not_null', 'error'),
    ('not_null:silver_product.product_code', 'silver_product', 'not_null', 'error'),
    ('not_null:silver_region.region_code', 'silver_region', 'not_null', 'error'),
    ('not_null:silver_sales.row_id', 'silver_sales', 'not_null', 'error'),
    ('not_null:silver_sales.order_id', 'silver_sales', 'not_null', 'error'),
    ('not_null:silver_sales.order_date', 'silver_sales', 'not_null', 'error'),
    ('not_null:silver_sales.customer_id', 'silver_sales', 'not_null', 'error'),
    ('not_null:dim_customer.customer_id', 'dim_customer', 'not_null', 'error'),
    ('not_null:dim_product.product_code', 'dim_product', 'not_null', 'error'),
    ('not_null:dim_region.region_code', 'dim_region', 'not_null', 'error'),
    ('not_null:dim_date.date_day', 'dim_date', 'not_null', 'error'),
    ('not_null:fct_sales.row_id', 'fct_sales', 'not_null', 'error'),
    ('not_null:fct_sales.order_id', 'fct_sales', 'not_null', 'error'),
    ('not_null:fct_sales.order_date', 'fct_sales', 'not_null', 'error'),
    ('not_null:mart_sales_daily.order_date', 'mart_sales_daily', 'not_null', 'error'),
    ('not_null:mart_sales_daily.order_count', 'mart_sales_daily', 'not_null', 'error'),
    ('not_null:mart_sales_daily.revenue', 'mart_sales_daily', 'not_null', 'error'),
    ('not_null:mart_sales_monthly.month_start', 'mart_sales_monthly', 'not_null', 'error'),
    ('not_null:mart_sales_monthly.revenue', 'mart_sales_monthly', 'not_null', 'error'),
    ('not_null:mart_sales_monthly.profit', 'mart_sales_monthly', 'not_null', 'error'),
    ('not_null:mart_customer_360.customer_id', 'mart_customer_360', 'not_null', 'error'),
    ('not_null:mart_customer_360.lifetime_revenue', 'mart_customer_360', 'not_null', 'error'),
    ('not_null:mart_customer_360.order_count', 'mart_customer_360', 'not_null', 'error'),
    ('not_null:mart_product_performance.product_code', 'mart_product_performance', 'not_null', 'error'),
    ('not_null:mart_product_performance.revenue', 'mart_product_performance', 'not_null', 'error'),
    ('not_null:mart_product_performance.units_sold', 'mart_product_performance', 'not_null', 'error'),
    ('not_null:mart_region_performance.region_code', 'mart_region_performance', 'not_null', 'error'),
    ('not_null:mart_region_performance.revenue', 'mart_region_performance', 'not_null', 'error'),
    ('not_null:mart_region_performance.order_count', 'mart_region_performance', 'not_null', 'error'),
    ('unique:silver_customer.customer_id', 'silver_customer', 'unique', 'error'),
    ('unique:silver_product.product_code', 'silver_product', 'unique', 'error'),
    ('unique:silver_region.region_code', 'silver_region', 'unique', 'error'),
    ('unique:silver_sales.row_id', 'silver_sales', 'unique', 'error'),
    ('unique:dim_customer.customer_id', 'dim_customer', 'unique', 'error'),
    ('unique:dim_product.product_code', 'dim_product', 'unique', 'error'),
    ('unique:dim_region.region_code', 'dim_region', 'unique', 'error'),
    ('unique:dim_date.date_day', 'dim_date', 'unique', 'error'),
    ('unique:fct_sales.row_id', 'fct_sales', 'unique', 'error'),
    ('unique:mart_sales_daily.order_date', 'mart_sales_daily', 'unique', 'error'),
    ('unique:mart_sales_monthly.month_start', 'mart_sales_monthly', 'unique', 'error'),
    ('unique:mart_customer_360.customer_id', 'mart_customer_360', 'unique', 'error'),
    ('unique:mart_product_performance.product_code', 'mart_product_performance', 'unique', 'error'),
    ('unique:mart_region_performance.region_code', 'mart_region_performance', 'unique', 'error'),
    ('accepted_values:silver_customer.marital_status', 'silver_customer', 'accepted_values', 'error'),
    ('accepted_values:silver_customer.gender', 'silver_customer', 'accepted_values', 'error'),
    ('accepted_values:silver_customer.is_home_owner', 'silver_customer', 'accepted_values', 'error'),
    ('accepted_values:silver_sales.segment', 'silver_sales', 'accepted_values', 'error'),
    ('relationships:silver_sales.customer_id', 'silver_sales', 'relationships', 'error'),
    ('relationships:silver_sales.product_code', 'silver_sales', 'relationships', 'warn'),
    ('relationships:silver_sales.region_code', 'silver_sales', 'relationships', 'warn'),
    ('relationships:fct_sales.order_date', 'fct_sales', 'relationships', 'error'),
    ('relationships:fct_sales.customer_id', 'fct_sales', 'relationships', 'error'),
    ('relationships:fct_sales.product_code', 'fct_sales', 'relationships', 'error'),
    ('relationships:fct_sales.region_code', 'fct_sales', 'relationships', 'error'),
    ('relationships:mart_customer_360.customer_id', 'mart_customer_360', 'relationships', 'error'),
    ('relationships:mart_product_performance.product_code', 'mart_product_performance', 'relationships', 'error'),
    ('relationships:mart_region_performance.region_code', 'mart_region_performance', 'relationships', 'error'),
    ('sales_values:silver_sales', 'silver_sales', 'sales_values', 'error')
) c(check_id, table_name, kind, severity)
left join (
    select check_id, failing_rows as failures from check_not_null
    union all select check_id, count(*) from check_unique group by check_id
    union all select check_id, count(*) from check_accepted_values group by check_id
    union all select check_id, sum(failing_rows) from check_relationships group by check_id
    union all select 'sales_values:silver_sales', count(*) from check_sales_values
) f on f.check_id = c.check_id
