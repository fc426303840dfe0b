-- One cleaned delivery-region row per raw key, from its latest loaded copy.
select
    {clean:region_code} as region_code,
    {clean:city} as city,
    {clean:state} as state,
    {clean:country} as country,
    country_latitude,
    country_longitude,
    {clean:region} as region,
    {clean:market} as market,
    _load_id as load_id
from (
    select *, row_number() over (partition by region_code order by _load_id desc, _row_uid desc) as rk
    from ecom_region
) where rk = 1
