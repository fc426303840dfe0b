-- Lifetime purchasing metrics per customer with lines and a dimension row.
select
    d.customer_id, d.first_name, d.last_name, d.full_name, d.gender, d.marital_status, d.email_address,
    d.annual_income, d.education_level, d.occupation, d.is_home_owner,
    a.first_order_date, a.last_order_date, a.sales_line_count, a.order_count,
    a.distinct_products_purchased, a.distinct_regions, a.lifetime_units, a.lifetime_revenue,
    a.lifetime_estimated_cost, a.lifetime_profit, a.lifetime_profit_margin,
    a.average_order_value, a.average_revenue_per_unit
from dim_customer d
join (
    select
        customer_id,
        min(order_date) as first_order_date,
        max(order_date) as last_order_date,
        count(*) as sales_line_count,
        count(distinct order_id) as order_count,
        count(distinct product_code) as distinct_products_purchased,
        count(distinct region_code) as distinct_regions,
        cast(sum(quantity) as bigint) as lifetime_units,
        cast(sum(revenue) as decimal(38,2)) as lifetime_revenue,
        cast(sum(estimated_cost) as decimal(38,2)) as lifetime_estimated_cost,
        cast(sum(profit) as decimal(38,2)) as lifetime_profit,
        {ratio:sum(profit):sum(revenue):4} as lifetime_profit_margin,
        {ratio:sum(revenue):count(distinct order_id):2} as average_order_value,
        {ratio:sum(revenue):sum(quantity):2} as average_revenue_per_unit
    from fct_sales
    group by customer_id
) a on d.customer_id = a.customer_id
