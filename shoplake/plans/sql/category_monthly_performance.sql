-- Monthly metrics per product category.
select cast(date_trunc('month', s.order_date) as date) as month_start, p.category,
       count(*) as sales_line_count, count(distinct s.order_id) as order_count,
       cast(sum(s.quantity) as bigint) as units_sold,
       cast(sum(s.revenue) as decimal(38,2)) as revenue, cast(sum(s.profit) as decimal(38,2)) as profit,
       {ratio:sum(s.profit):sum(s.revenue):4} as profit_margin
from fct_sales s left join dim_product p on s.product_code = p.product_code
where s.order_date is not null
group by 1, 2
