-- Copies, surviving keys, superseded and re-delivered copies per source table.
select table_name, copies, kept_rows, copies - kept_rows as superseded_copies,
       copies - distinct_rows as redelivered_copies, distinct_loads
from (
    select 'ecom_sales' as table_name, count(*) as copies,
           count(distinct row_id) + max(case when row_id is null then 1 else 0 end) as kept_rows,
           (select count(*) from (select distinct * from ecom_sales)) as distinct_rows,
           count(distinct _load_id) as distinct_loads from ecom_sales
    union all
    select 'ecom_customer', count(*), count(distinct customer_id) + max(case when customer_id is null then 1 else 0 end),
           (select count(*) from (select distinct * from ecom_customer)), count(distinct _load_id) from ecom_customer
    union all
    select 'ecom_product', count(*), count(distinct product_code) + max(case when product_code is null then 1 else 0 end),
           (select count(*) from (select distinct * from ecom_product)), count(distinct _load_id) from ecom_product
    union all
    select 'ecom_region', count(*), count(distinct region_code) + max(case when region_code is null then 1 else 0 end),
           (select count(*) from (select distinct * from ecom_region)), count(distinct _load_id) from ecom_region
)
