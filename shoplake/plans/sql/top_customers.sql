-- The ten customers with the highest lifetime revenue.
select cast(row_number() over (order by lifetime_revenue desc nulls last, customer_id) as integer) as rank_no,
       customer_id, full_name, order_count, lifetime_revenue, lifetime_profit, lifetime_profit_margin
from mart_customer_360
order by lifetime_revenue desc nulls last, customer_id
limit 10
