-- Distinct normalized filter sets with use counts.
select start_date, end_date, category, market, segment, count(*) as views,
       min(viewed_at) as first_viewed_at, max(viewed_at) as last_viewed_at
from normalized_views group by all
