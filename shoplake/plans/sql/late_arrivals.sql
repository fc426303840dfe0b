-- Lines per order month whose first copy was loaded more than seven days after the order date.
select s.order_month as month_start,
       count(*) as sales_line_count,
       count(*) filter (where d.delay > 7) as late_line_count,
       {ratio:count(*) filter (where d.delay > 7):count(*):4} as late_share,
       cast(max(d.delay) as integer) as max_delay_days
from silver_sales s
join (
    select row_id, min(_load_id) as first_load from ecom_sales group by row_id
) f on f.row_id = s.row_id
cross join lateral (
    select datediff('day', s.order_date, cast(to_timestamp(cast(split_part(f.first_load, '.', 1) as bigint)) as date)) as delay
) d
where s.order_date is not null
group by s.order_month
