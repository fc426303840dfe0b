-- Logged dashboard views with NULL, '' and 'All' filters turned into NULL.
select view_id, viewed_at, start_date, end_date,
       case when category is null or category = '' or category = 'All' then null else category end as category,
       case when market is null or market = '' or market = 'All' then null else market end as market,
       case when segment is null or segment = '' or segment = 'All' then null else segment end as segment
from dashboard_views
