-- Monthly revenue per market with growth over the market's previous month present.
select market, month_start, revenue, orders,
       {ratio:revenue - lag(revenue) over (partition by market order by month_start):lag(revenue) over (partition by market order by month_start):4} as revenue_growth
from (
    select r.market, cast(date_trunc('month', s.order_date) as date) as month_start,
           cast(sum(s.revenue) as decimal(38,2)) as revenue, count(distinct s.order_id) as orders
    from fct_sales s left join dim_region r on s.region_code = r.region_code
    where s.order_date is not null
    group by 1, 2
)
