-- Child key values without a parent row.
select 'relationships:silver_sales.customer_id' as check_id, cast(x.customer_id as varchar) as value, count(*) as failing_rows from silver_sales x where x.customer_id is not null and not exists (select 1 from silver_customer y where y.customer_id = x.customer_id) group by x.customer_id
union all
select 'relationships:silver_sales.product_code' as check_id, cast(x.product_code as varchar) as value, count(*) as failing_rows from silver_sales x where x.product_code is not null and not exists (select 1 from silver_product y where y.product_code = x.product_code) group by x.product_code
union all
select 'relationships:silver_sales.region_code' as check_id, cast(x.region_code as varchar) as value, count(*) as failing_rows from silver_sales x where x.region_code is not null and not exists (select 1 from silver_region y where y.region_code = x.region_code) group by x.region_code
union all
select 'relationships:fct_sales.order_date' as check_id, cast(x.order_date as varchar) as value, count(*) as failing_rows from fct_sales x where x.order_date is not null and not exists (select 1 from dim_date y where y.date_day = x.order_date) group by x.order_date
union all
select 'relationships:fct_sales.customer_id' as check_id, cast(x.customer_id as varchar) as value, count(*) as failing_rows from fct_sales x where x.customer_id is not null and not exists (select 1 from dim_customer y where y.customer_id = x.customer_id) group by x.customer_id
union all
select 'relationships:fct_sales.product_code' as check_id, cast(x.product_code as varchar) as value, count(*) as failing_rows from fct_sales x where x.product_code is not null and not exists (select 1 from dim_product y where y.product_code = x.product_code) group by x.product_code
union all
select 'relationships:fct_sales.region_code' as check_id, cast(x.region_code as varchar) as value, count(*) as failing_rows from fct_sales x where x.region_code is not null and not exists (select 1 from dim_region y where y.region_code = x.region_code) group by x.region_code
union all
select 'relationships:mart_customer_360.customer_id' as check_id, cast(x.customer_id as varchar) as value, count(*) as failing_rows from mart_customer_360 x where x.customer_id is not null and not exists (select 1 from dim_customer y where y.customer_id = x.customer_id) group by x.customer_id
union all
select 'relationships:mart_product_performance.product_code' as check_id, cast(x.product_code as varchar) as value, count(*) as failing_rows from mart_product_performance x where x.product_code is not null and not exists (select 1 from dim_product y where y.product_code = x.product_code) group by x.product_code
union all
select 'relationships:mart_region_performance.region_code' as check_id, cast(x.region_code as varchar) as value, count(*) as failing_rows from mart_region_performance x where x.region_code is not null and not exists (select 1 from dim_region y where y.region_code = x.region_code) group by x.region_code
