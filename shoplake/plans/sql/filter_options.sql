-- Dashboard filter values in code point order.
select filter_name, value, cast(row_number() over (partition by filter_name order by value) as integer) as sort_order
from (
    select distinct 'category' as filter_name, category as value from dim_product
    where product_code <> 'UNKNOWN' and category is not null
    union all
    select distinct 'market', market from dim_region where region_code <> 'UNKNOWN' and market is not null
    union all
    select distinct 'segment', segment from fct_sales where segment is not null
)
