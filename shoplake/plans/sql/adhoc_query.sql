-- The example analyst question over the approved tables, capped at 100 rows.
select d.year, r.market, sum(f.revenue) as revenue, count(distinct f.order_id) as orders
from fct_sales f
join dim_date d on f.order_date = d.date_day
join dim_region r on f.region_code = r.region_code
group by d.year, r.market
order by revenue desc, d.year, r.market
limit 100
