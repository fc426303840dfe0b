-- Checks of every layer the build reached; a layer with a failing error check is the last.
with q as (
    select case when table_name like 'silver_%' then 'silver'
                when table_name like 'mart_%' then 'marts' else 'core' end as layer, *
    from quality_report
),
layers as (
    select layer, case layer when 'silver' then 1 when 'core' then 2 else 3 end as pos,
           max(case when status = 'fail' then 1 else 0 end) as failed
    from q group by layer
),
reached as (
    select l.layer from layers l
    where not exists (select 1 from layers e where e.pos < l.pos and e.failed = 1)
)
select q.layer, q.check_id, q.table_name, q.kind, q.severity, q.failures, q.status
from q where q.layer in (select layer from reached)
