-- Revenue by order month, recomputed from the copies known at the end of every load month.
with copies as (
    select *, cast(date_trunc('month', make_timestamp(cast(split_part(_load_id, '.', 1) as bigint) * 1000000)) as date) as load_month
    from ecom_sales
), load_months as (
    select load_month, row_number() over (order by load_month) as month_no from (select distinct load_month from copies)
), known as (
    select m.month_no, m.load_month as known_month, cast(date_trunc('month', c.order_date) as date) as order_month, c.sales
    from load_months m join copies c on c.load_month <= m.load_month
    qualify row_number() over (partition by m.month_no, c.row_id order by c._load_id desc, c._row_uid desc) = 1
), totals as (
    select month_no, known_month, order_month, count(*) as sales_line_count, cast(sum(sales) as decimal(38,2)) as revenue
    from known group by all
)
select t.known_month, t.order_month, t.sales_line_count, t.revenue,
       cast(coalesce(t.revenue, 0) - coalesce(p.revenue, 0) as decimal(38,2)) as revenue_change
from totals t left join totals p on p.month_no = t.month_no - 1 and p.order_month is not distinct from t.order_month
