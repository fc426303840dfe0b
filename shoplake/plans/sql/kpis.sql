-- Headline figures of the opening filter set.
select
    cast(sum(revenue) as decimal(38,2)) as revenue,
    cast(sum(profit) as decimal(38,2)) as profit,
    {ratio:sum(profit):sum(revenue):4} as margin,
    count(distinct order_id) as orders,
    count(distinct customer_id) as customers,
    {ratio:100.0 * count(*) filter (where profit > 0):count(*):2} as profitable_sales_percentage
from filtered_sales
