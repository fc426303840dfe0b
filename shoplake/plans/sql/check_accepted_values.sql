-- Values outside the accepted set of coded columns.
select 'accepted_values:silver_customer.marital_status' as check_id, cast(marital_status as varchar) as value, count(*) as occurrences from silver_customer where marital_status is not null and marital_status not in ('Married', 'Single') group by marital_status
union all
select 'accepted_values:silver_customer.gender' as check_id, cast(gender as varchar) as value, count(*) as occurrences from silver_customer where gender is not null and gender not in ('Male', 'Female') group by gender
union all
select 'accepted_values:silver_customer.is_home_owner' as check_id, cast(is_home_owner as varchar) as value, count(*) as occurrences from silver_customer where is_home_owner is not null and is_home_owner not in (true, false) group by is_home_owner
union all
select 'accepted_values:silver_sales.segment' as check_id, cast(segment as varchar) as value, count(*) as occurrences from silver_sales where segment is not null and segment not in ('Consumer', 'Corporate', 'Self-Employed') group by segment
