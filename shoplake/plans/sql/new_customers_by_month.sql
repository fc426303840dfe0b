-- Customers per month of first purchase.
select cast(date_trunc('month', first_order_date) as date) as cohort_month,
       count(*) as new_customers,
       cast(sum(lifetime_revenue) as decimal(38,2)) as cohort_lifetime_revenue,
       cast(sum(order_count) as bigint) as cohort_orders
from mart_customer_360 where first_order_date is not null group by 1
