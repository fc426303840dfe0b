-- Customer dimension with full name and the unknown member.
select customer_id, first_name, last_name, first_name || ' ' || last_name as full_name,
       birth_date, marital_status, gender, email_address, annual_income,
       education_level, occupation, is_home_owner
from silver_customer
union all
select 'UNKNOWN', 'Unknown', 'Unknown', 'Unknown', null, null, null, null, null, null, null, null
