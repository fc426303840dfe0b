-- One cleaned sales line per row_id, from its latest loaded copy.
select
    row_id,
    {clean:order_id} as order_id,
    order_date,
    cast(date_trunc('month', order_date) as date) as order_month,
    cast(year(order_date) as integer) as order_year,
    {clean:customer_id} as customer_id,
    {clean:segment} as segment,
    {clean:region_code} as region_code,
    {clean:product_code} as product_code,
    quantity,
    sales,
    discount,
    profit,
    cast(sales - profit as decimal(18,2)) as estimated_cost,
    {ratio:profit:sales:4} as profit_margin,
    _load_id as load_id
from (
    select *, row_number() over (partition by row_id order by _load_id desc, _row_uid desc) as rk
    from ecom_sales
) where rk = 1
