-- The 25 highest-revenue market and country pairs of the opening filter set.
select market, country,
       count(distinct order_id) as orders,
       cast(sum(revenue) as decimal(38,2)) as revenue,
       cast(sum(profit) as decimal(38,2)) as profit,
       {ratio:sum(profit):sum(revenue):4} as margin
from filtered_sales
group by market, country
order by revenue desc nulls last, market, country
limit 25
