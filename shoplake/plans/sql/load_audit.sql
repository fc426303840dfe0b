-- Rows, keys and first-seen keys per source table and load.
with keyed as (
    select 'ecom_sales' as table_name, cast(row_id as varchar) as k, _load_id from ecom_sales
    union all select 'ecom_customer', customer_id, _load_id from ecom_customer
    union all select 'ecom_product', product_code, _load_id from ecom_product
    union all select 'ecom_region', region_code, _load_id from ecom_region
),
firsts as (select table_name, k, min(_load_id) as first_load from keyed group by all)
select a.table_name, a._load_id as load_id, count(*) as row_count, count(distinct a.k) as key_count,
       cast(coalesce(max(n.new_keys), 0) as bigint) as new_keys
from keyed a
left join (select table_name, first_load, count(*) as new_keys from firsts group by all) n
  on n.table_name = a.table_name and n.first_load = a._load_id
group by a.table_name, a._load_id
