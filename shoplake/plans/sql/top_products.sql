-- The 30 highest-revenue products of the opening filter set.
select product_code, product_name, category,
       cast(sum(quantity) as bigint) as units_sold,
       cast(sum(revenue) as decimal(38,2)) as revenue,
       cast(sum(profit) as decimal(38,2)) as profit,
       {ratio:sum(profit):sum(revenue):4} as margin
from filtered_sales
group by product_code, product_name, category
order by revenue desc nulls last, product_code, product_name, category
limit 30
