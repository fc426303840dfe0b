-- Gap-free calendar between the first and last order date.
select
    cast(d as date) as date_day,
    cast(year(d) as integer) as year,
    cast(quarter(d) as integer) as quarter,
    cast(month(d) as integer) as month_number,
    strftime(d, '%B') as month_name,
    cast(weekofyear(d) as integer) as week_number,
    cast(day(d) as integer) as day_of_month,
    strftime(d, '%A') as day_name,
    dayofweek(d) in (0, 6) as is_weekend
from (
    select unnest(generate_series(min(order_date), max(order_date), interval 1 day)) as d
    from silver_sales
    having min(order_date) is not null
)
