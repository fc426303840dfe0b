-- One cleaned customer row per raw key, from its latest loaded copy.
select
    {clean:customer_id} as customer_id,
    {clean:first_name} as first_name,
    {clean:last_name} as last_name,
    birth_date,
    case upper({clean:marital_status}) when 'M' then 'Married' when 'S' then 'Single' end as marital_status,
    case upper({clean:gender}) when 'M' then 'Male' when 'F' then 'Female' end as gender,
    -- Full Unicode lower-casing maps U+0130 to 'i' followed by U+0307.
    lower(replace({clean:email_address}, chr(304), 'i' || chr(775))) as email_address,
    annual_income,
    {clean:education_level} as education_level,
    {clean:occupation} as occupation,
    case upper({clean:home_owner}) when 'Y' then true when 'N' then false end as is_home_owner,
    _load_id as load_id
from (
    select *, row_number() over (partition by customer_id order by _load_id desc, _row_uid desc) as rk
    from ecom_customer
) where rk = 1
