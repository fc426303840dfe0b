-- One cleaned product row per raw key, from its latest loaded copy.
select
    {clean:product_code} as product_code,
    {clean:product} as product_name,
    {clean:category} as category,
    {clean:subcategory} as subcategory,
    _load_id as load_id
from (
    select *, row_number() over (partition by product_code order by _load_id desc, _row_uid desc) as rk
    from ecom_product
) where rk = 1
