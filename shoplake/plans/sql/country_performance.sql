-- All market and country pairs ranked by revenue with revenue share.
select market, country,
       cast(row_number() over (order by revenue desc nulls last, market, country) as integer) as rank_no,
       orders, customers, revenue, profit, profit_margin,
       {ratio:revenue:sum(revenue) over ():4} as revenue_share
from (
    select r.market, r.country, count(distinct s.order_id) as orders, count(distinct s.customer_id) as customers,
           cast(sum(s.revenue) as decimal(38,2)) as revenue, cast(sum(s.profit) as decimal(38,2)) as profit,
           {ratio:sum(s.profit):sum(s.revenue):4} as profit_margin
    from fct_sales s left join dim_region r on s.region_code = r.region_code
    group by r.market, r.country
)
