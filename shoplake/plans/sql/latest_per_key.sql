-- Winning copy, copies and distinct loads per source table and raw key.
select table_name, raw_key, max(struct_pack(l := _load_id, u := _row_uid)).l as load_id,
       max(struct_pack(l := _load_id, u := _row_uid)).u as row_uid,
       count(*) as copies, count(distinct _load_id) as distinct_loads
from (
    select 'ecom_sales' as table_name, cast(row_id as varchar) as raw_key, _load_id, _row_uid from ecom_sales
    union all select 'ecom_customer', customer_id, _load_id, _row_uid from ecom_customer
    union all select 'ecom_product', product_code, _load_id, _row_uid from ecom_product
    union all select 'ecom_region', region_code, _load_id, _row_uid from ecom_region
) group by table_name, raw_key
