-- Revenue and line totals of the fact and each mart, compared with the fact.
with t as (
    select 'fct_sales' as source_name, cast(sum(revenue) as decimal(38,2)) as total_revenue, count(*) as total_lines from fct_sales
    union all select 'mart_sales_daily', cast(sum(revenue) as decimal(38,2)), cast(sum(sales_line_count) as bigint) from mart_sales_daily
    union all select 'mart_sales_monthly', cast(sum(revenue) as decimal(38,2)), cast(sum(sales_line_count) as bigint) from mart_sales_monthly
    union all select 'mart_customer_360', cast(sum(lifetime_revenue) as decimal(38,2)), cast(sum(sales_line_count) as bigint) from mart_customer_360
    union all select 'mart_product_performance', cast(sum(revenue) as decimal(38,2)), cast(sum(sales_line_count) as bigint) from mart_product_performance
    union all select 'mart_region_performance', cast(sum(revenue) as decimal(38,2)), cast(sum(sales_line_count) as bigint) from mart_region_performance
)
select source_name, total_revenue, total_lines,
       coalesce(total_revenue is not distinct from (select total_revenue from t where source_name = 'fct_sales')
                and total_lines = (select total_lines from t where source_name = 'fct_sales'), false) as matches_fact
from t
