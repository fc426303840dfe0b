-- Sales metrics per month with growth over the previous month present.
select
    month_start,
    cast(year(month_start) as integer) as order_year,
    cast(month(month_start) as integer) as order_month,
    sales_line_count, order_count, customer_count, units_sold, revenue, estimated_cost, profit,
    profit_margin, weighted_average_discount,
    {ratio:revenue - lag(revenue) over (order by month_start asc nulls last):lag(revenue) over (order by month_start asc nulls last):4} as month_over_month_revenue_growth,
    {ratio:profit - lag(profit) over (order by month_start asc nulls last):abs(lag(profit) over (order by month_start asc nulls last)):4} as month_over_month_profit_growth
from (
    select
        cast(date_trunc('month', order_date) as date) as month_start,
        count(*) as sales_line_count,
        count(distinct order_id) as order_count,
        count(distinct customer_id) as customer_count,
        cast(sum(quantity) as bigint) as units_sold,
        cast(sum(revenue) as decimal(38,2)) as revenue,
        cast(sum(estimated_cost) as decimal(38,2)) as estimated_cost,
        cast(sum(profit) as decimal(38,2)) as profit,
        {ratio:sum(profit):sum(revenue):4} as profit_margin,
        {ratio:sum(discount * revenue):sum(revenue):4} as weighted_average_discount
    from fct_sales
    group by 1
)
