-- Delivery-region dimension with the unknown member.
select region_code, city, state, country, country_latitude, country_longitude, region, market from silver_region
union all
select 'UNKNOWN', 'Unknown', 'Unknown', 'Unknown', null, null, 'Unknown', 'Unknown'
