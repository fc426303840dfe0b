-- Sales per weekday through the calendar.
select cast(dayofweek(d.date_day) as integer) as day_of_week, d.day_name, d.is_weekend,
       count(*) as calendar_days,
       count(a.order_date) as days_with_sales,
       cast(coalesce(sum(a.lines), 0) as bigint) as sales_line_count,
       cast(sum(a.revenue) as decimal(38,2)) as revenue,
       cast(sum(a.profit) as decimal(38,2)) as profit,
       {ratio:sum(a.profit):sum(a.revenue):4} as profit_margin,
       {ratio:sum(a.revenue):count(*):2} as revenue_per_calendar_day
from dim_date d
left join (
    select order_date, count(*) as lines, sum(revenue) as revenue, sum(profit) as profit
    from fct_sales group by order_date
) a on a.order_date = d.date_day
group by 1, 2, 3
