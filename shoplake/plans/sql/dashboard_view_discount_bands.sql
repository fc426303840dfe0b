-- Discount bands for every logged view.
select view_id,
       case when discount = 0 then 'No discount' when discount <= 0.10 then '1-10%'
            when discount <= 0.20 then '11-20%' when discount <= 0.40 then '21-40%' else 'Over 40%' end as discount_band,
       cast(case when discount = 0 then 1 when discount <= 0.10 then 2 when discount <= 0.20 then 3
                 when discount <= 0.40 then 4 else 5 end as integer) as band_order,
       count(*) as sales_count,
       cast(sum(revenue) as decimal(38,2)) as revenue, cast(sum(profit) as decimal(38,2)) as profit,
       {ratio:sum(profit):sum(revenue):4} as margin
from view_lines group by 1, 2, 3
