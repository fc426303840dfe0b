-- Monthly share of revenue on lines with an unknown product or region.
select cast(date_trunc('month', order_date) as date) as month_start,
       count(*) as sales_line_count,
       cast(sum(revenue) as decimal(38,2)) as revenue,
       count(*) filter (where product_code = 'UNKNOWN') as unknown_product_lines,
       count(*) filter (where region_code = 'UNKNOWN') as unknown_region_lines,
       cast(coalesce(sum(revenue) filter (where product_code = 'UNKNOWN'), 0) as decimal(38,2)) as unknown_product_revenue,
       cast(coalesce(sum(revenue) filter (where region_code = 'UNKNOWN'), 0) as decimal(38,2)) as unknown_region_revenue,
       {ratio:coalesce(sum(revenue) filter (where product_code = 'UNKNOWN' or region_code = 'UNKNOWN'), 0):sum(revenue):4} as unknown_revenue_share
from fct_sales where order_date is not null group by 1
