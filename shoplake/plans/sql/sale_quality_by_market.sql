-- Sale-quality classes per market.
select r.market,
       case when s.profit <= 0 then 'Unprofitable' when s.profit_margin >= 0.40 then 'Excellent'
            when s.profit_margin >= 0.1635 then 'Good' else 'Low margin' end as sale_quality,
       count(*) as sales_count,
       cast(sum(s.revenue) as decimal(38,2)) as revenue,
       cast(sum(s.profit) as decimal(38,2)) as profit
from fct_sales s left join dim_region r on s.region_code = r.region_code
group by 1, 2
