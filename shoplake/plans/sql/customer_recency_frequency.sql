-- Recency, yearly frequency and revenue quarter of each customer with sales and a customer record.
select customer_id,
       cast(datediff('day', last_order, last_day) as integer) as days_since_last_order,
       orders_last_12_months,
       lifetime_revenue,
       cast(case when lifetime_revenue is not null
            then 1 + (4 * (rank() over (order by lifetime_revenue desc nulls last) - 1)) // count(lifetime_revenue) over () end as integer) as revenue_band
from (
    select f.customer_id, max(f.order_date) as last_order, any_value(d.last_day) as last_day,
           count(distinct f.order_id) filter (where f.order_date > cast(d.last_day - interval 12 month as date)) as orders_last_12_months,
           cast(sum(f.revenue) as decimal(38,2)) as lifetime_revenue
    from fct_sales f cross join (select max(order_date) as last_day from fct_sales) d
    where f.customer_id in (select customer_id from silver_customer where customer_id is not null)
    group by f.customer_id
)
