-- Monthly figures for every logged view.
select view_id, cast(date_trunc('month', order_date) as date) as month,
       cast(sum(revenue) as decimal(38,2)) as revenue, cast(sum(profit) as decimal(38,2)) as profit,
       {ratio:sum(profit):sum(revenue):4} as margin
from view_lines group by 1, 2
