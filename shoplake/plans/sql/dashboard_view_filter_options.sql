-- Filter values from the latest copies loaded by the time of each view.
with stamped as (
    select *, cast(epoch_us(viewed_at) // 1000000 as varchar) || '.' || lpad(cast(epoch_us(viewed_at) % 1000000 as varchar), 6, '0') as stamp
    from dashboard_views
), offered as (
    select view_id, 'category' as name, {clean:category} as value from (
        select view_id, category, product_code, row_number() over (partition by view_id, product_code order by _load_id desc, _row_uid desc) as rk
        from (select view_id, stamp from stamped) join ecom_product on _load_id <= stamp
    ) where rk = 1 and {clean:product_code} <> 'UNKNOWN'
    union
    select view_id, 'market', {clean:market} from (
        select view_id, market, region_code, row_number() over (partition by view_id, region_code order by _load_id desc, _row_uid desc) as rk
        from (select view_id, stamp from stamped) join ecom_region on _load_id <= stamp
    ) where rk = 1 and {clean:region_code} <> 'UNKNOWN'
    union
    select view_id, 'segment', {clean:segment} from (
        select view_id, segment, row_number() over (partition by view_id, row_id order by _load_id desc, _row_uid desc) as rk
        from (select view_id, stamp from stamped) join ecom_sales on _load_id <= stamp
    ) where rk = 1
), lists as (
    select v.view_id, v.category, v.market, v.segment,
        coalesce((select list(value order by value) from offered o where o.view_id = v.view_id and name = 'category' and value is not null), []) as categories,
        coalesce((select list(value order by value) from offered o where o.view_id = v.view_id and name = 'market' and value is not null), []) as markets,
        coalesce((select list(value order by value) from offered o where o.view_id = v.view_id and name = 'segment' and value is not null), []) as segments
    from stamped v
)
select view_id, categories, markets, segments, list_filter([
    case when category not in ('', 'All') and not list_contains(categories, category) then 'category' end,
    case when market not in ('', 'All') and not list_contains(markets, market) then 'market' end,
    case when segment not in ('', 'All') and not list_contains(segments, segment) then 'segment' end
], lambda x: x is not null) as stale_filters
from lists
