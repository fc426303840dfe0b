-- Yearly metrics with growth over the previous year present.
select order_year, sales_line_count, order_count, customer_count, units_sold, revenue, profit, profit_margin,
       {ratio:revenue - lag(revenue) over (order by order_year):lag(revenue) over (order by order_year):4} as year_over_year_revenue_growth
from (
    select cast(year(order_date) as integer) as order_year, count(*) as sales_line_count,
           count(distinct order_id) as order_count, count(distinct customer_id) as customer_count,
           cast(sum(quantity) as bigint) as units_sold, cast(sum(revenue) as decimal(38,2)) as revenue,
           cast(sum(profit) as decimal(38,2)) as profit, {ratio:sum(profit):sum(revenue):4} as profit_margin
    from fct_sales where order_date is not null group by 1
)
