-- Line-grain fact with conformed product and region keys.
select
    s.row_id, s.order_id, s.order_date, s.customer_id,
    coalesce(p.product_code, 'UNKNOWN') as product_code,
    coalesce(r.region_code, 'UNKNOWN') as region_code,
    s.segment, s.quantity, s.sales as revenue, s.discount, s.profit, s.estimated_cost, s.profit_margin
from silver_sales s
left join (select product_code from silver_product) p on s.product_code = p.product_code
left join (select region_code from silver_region) r on s.region_code = r.region_code
