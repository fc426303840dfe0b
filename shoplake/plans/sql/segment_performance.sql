-- Lifetime metrics per customer segment.
select segment, count(*) as sales_line_count, count(distinct order_id) as order_count,
       count(distinct customer_id) as customer_count, cast(sum(quantity) as bigint) as units_sold,
       cast(sum(revenue) as decimal(38,2)) as revenue, cast(sum(profit) as decimal(38,2)) as profit,
       {ratio:sum(profit):sum(revenue):4} as profit_margin,
       {ratio:sum(discount * revenue):sum(revenue):4} as weighted_average_discount
from fct_sales group by segment
