-- Lifetime sales metrics per delivery region with sales.
select
    d.region_code, d.city, d.state, d.country, d.region, d.market, d.country_latitude, d.country_longitude,
    a.sales_line_count, a.order_count, a.customer_count, a.distinct_products_sold, a.units_sold,
    a.revenue, a.estimated_cost, a.profit, a.profit_margin, a.average_order_value,
    a.weighted_average_discount, a.first_sale_date, a.last_sale_date
from dim_region d
join (
    select
        region_code,
        count(*) as sales_line_count,
        count(distinct order_id) as order_count,
        count(distinct customer_id) as customer_count,
        count(distinct product_code) as distinct_products_sold,
        cast(sum(quantity) as bigint) as units_sold,
        cast(sum(revenue) as decimal(38,2)) as revenue,
        cast(sum(estimated_cost) as decimal(38,2)) as estimated_cost,
        cast(sum(profit) as decimal(38,2)) as profit,
        {ratio:sum(profit):sum(revenue):4} as profit_margin,
        {ratio:sum(revenue):count(distinct order_id):2} as average_order_value,
        {ratio:sum(discount * revenue):sum(revenue):4} as weighted_average_discount,
        min(order_date) as first_sale_date,
        max(order_date) as last_sale_date
    from fct_sales
    group by region_code
) a on d.region_code = a.region_code
