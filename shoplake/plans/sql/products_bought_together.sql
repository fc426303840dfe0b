-- Pairs of known products within the same orders, with their lift over chance.
with baskets as (
    select distinct order_id, product_code from fct_sales where order_id is not null and product_code <> 'UNKNOWN'
), sold as (select product_code, count(*) as n from baskets group by product_code)
select product_a, product_b, orders_together, a.n as orders_a, b.n as orders_b,
       orders_together * cast((select count(distinct order_id) from baskets) as double) / (cast(a.n as double) * b.n) as lift
from (
    select x.product_code as product_a, y.product_code as product_b, count(*) as orders_together
    from baskets x join baskets y on x.order_id = y.order_id and x.product_code < y.product_code
    group by all
) join sold a on a.product_code = product_a join sold b on b.product_code = product_b
