-- Lifetime sales metrics per sold product.
select
    d.product_code, d.product_name, d.category, d.subcategory,
    a.sales_line_count, a.order_count, a.customer_count, a.units_sold, a.revenue, a.estimated_cost,
    a.profit, a.profit_margin, a.average_revenue_per_unit, a.weighted_average_discount,
    a.first_sale_date, a.last_sale_date
from dim_product d
join (
    select
        product_code,
        count(*) as sales_line_count,
        count(distinct order_id) as order_count,
        count(distinct customer_id) as customer_count,
        cast(sum(quantity) as bigint) as units_sold,
        cast(sum(revenue) as decimal(38,2)) as revenue,
        cast(sum(estimated_cost) as decimal(38,2)) as estimated_cost,
        cast(sum(profit) as decimal(38,2)) as profit,
        {ratio:sum(profit):sum(revenue):4} as profit_margin,
        {ratio:sum(revenue):sum(quantity):2} as average_revenue_per_unit,
        {ratio:sum(discount * revenue):sum(revenue):4} as weighted_average_discount,
        min(order_date) as first_sale_date,
        max(order_date) as last_sale_date
    from fct_sales
    group by product_code
) a on d.product_code = a.product_code
