-- Every (view, line) pair the view's filter set selects.
select v.view_id, e.*
from normalized_views v
join enriched_sales e
  on e.order_date between v.start_date and v.end_date
 and (v.category is null or e.category = v.category)
 and (v.market is null or e.market = v.market)
 and (v.segment is null or e.segment = v.segment)
