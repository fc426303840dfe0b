-- Sale-quality classes for every logged view.
select view_id,
       case when profit <= 0 then 'Unprofitable' when profit_margin >= 0.40 then 'Excellent'
            when profit_margin >= 0.1635 then 'Good' else 'Low margin' end as sale_quality,
       count(*) as sales_count,
       cast(sum(revenue) as decimal(38,2)) as revenue, cast(sum(profit) as decimal(38,2)) as profit
from view_lines group by 1, 2
