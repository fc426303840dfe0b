-- Repeated values of every column required to be unique.
select 'unique:silver_customer.customer_id' as check_id, cast(customer_id as varchar) as value, count(*) as occurrences from silver_customer where customer_id is not null group by customer_id having count(*) > 1
union all
select 'unique:silver_product.product_code' as check_id, cast(product_code as varchar) as value, count(*) as occurrences from silver_product where product_code is not null group by product_code having count(*) > 1
union all
select 'unique:silver_region.region_code' as check_id, cast(region_code as varchar) as value, count(*) as occurrences from silver_region where region_code is not null group by region_code having count(*) > 1
union all
select 'unique:silver_sales.row_id' as check_id, cast(row_id as varchar) as value, count(*) as occurrences from silver_sales where row_id is not null group by row_id having count(*) > 1
union all
select 'unique:dim_customer.customer_id' as check_id, cast(customer_id as varchar) as value, count(*) as occurrences from dim_customer where customer_id is not null group by customer_id having count(*) > 1
union all
select 'unique:dim_product.product_code' as check_id, cast(product_code as varchar) as value, count(*) as occurrences from dim_product where product_code is not null group by product_code having count(*) > 1
union all
select 'unique:dim_region.region_code' as check_id, cast(region_code as varchar) as value, count(*) as occurrences from dim_region where region_code is not null group by region_code having count(*) > 1
union all
select 'unique:dim_date.date_day' as check_id, cast(date_day as varchar) as value, count(*) as occurrences from dim_date where date_day is not null group by date_day having count(*) > 1
union all
select 'unique:fct_sales.row_id' as check_id, cast(row_id as varchar) as value, count(*) as occurrences from fct_sales where row_id is not null group by row_id having count(*) > 1
union all
select 'unique:mart_sales_daily.order_date' as check_id, cast(order_date as varchar) as value, count(*) as occurrences from mart_sales_daily where order_date is not null group by order_date having count(*) > 1
union all
select 'unique:mart_sales_monthly.month_start' as check_id, cast(month_start as varchar) as value, count(*) as occurrences from mart_sales_monthly where month_start is not null group by month_start having count(*) > 1
union all
select 'unique:mart_customer_360.customer_id' as check_id, cast(customer_id as varchar) as value, count(*) as occurrences from mart_customer_360 where customer_id is not null group by customer_id having count(*) > 1
union all
select 'unique:mart_product_performance.product_code' as check_id, cast(product_code as varchar) as value, count(*) as occurrences from mart_product_performance where product_code is not null group by product_code having count(*) > 1
union all
select 'unique:mart_region_performance.region_code' as check_id, cast(region_code as varchar) as value, count(*) as occurrences from mart_region_performance where region_code is not null group by region_code having count(*) > 1
