-- Sales metrics per order day.
select
    order_date,
    cast(year(order_date) as integer) as year,
    cast(month(order_date) as integer) as month,
    cast(dayofweek(order_date) as integer) as day_of_week,
    count(*) as sales_line_count,
    count(distinct order_id) as order_count,
    count(distinct customer_id) as customer_count,
    cast(sum(quantity) as bigint) as units_sold,
    cast(sum(revenue) as decimal(38,2)) as revenue,
    cast(sum(estimated_cost) as decimal(38,2)) as estimated_cost,
    cast(sum(profit) as decimal(38,2)) as profit,
    {ratio:sum(profit):sum(revenue):4} as profit_margin,
    {ratio:sum(discount * revenue):sum(revenue):4} as weighted_average_discount,
    count(*) filter (where profit < 0) as unprofitable_line_count
from fct_sales
group by order_date
