-- The five highest-revenue products of each category.
select category, rank_no, product_code, product_name, units_sold, revenue, profit, profit_margin
from (
    select *, cast(row_number() over (partition by category order by revenue desc nulls last, product_code) as integer) as rank_no
    from mart_product_performance
) where rank_no <= 5
