-- Unknown metric and dimension names of every logged request.
select request_id,
       list_sort(list_distinct(list_filter(mn, lambda x: x is not null and x not in
           ('revenue', 'profit', 'margin', 'units', 'orders', 'customers', 'average_order_value', 'weighted_discount', 'sales_lines')))) as unknown_metrics,
       list_sort(list_distinct(list_filter(dn, lambda x: x is not null and x not in
           ('year', 'month', 'segment', 'category', 'subcategory', 'market', 'country', 'region')))) as unknown_dimensions,
       len(list_filter(mn, lambda x: x is not null and x not in
           ('revenue', 'profit', 'margin', 'units', 'orders', 'customers', 'average_order_value', 'weighted_discount', 'sales_lines'))) = 0
       and len(list_filter(dn, lambda x: x is not null and x not in
           ('year', 'month', 'segment', 'category', 'subcategory', 'market', 'country', 'region'))) = 0
       and len(list_filter(mn, lambda x: x is not null)) > 0 as accepted
from (
    select request_id,
           list_transform(coalesce(metrics, []), lambda x: lower({clean:x})) as mn,
           list_transform(coalesce(dimensions, []), lambda x: lower({clean:x})) as dn
    from metric_requests
)
