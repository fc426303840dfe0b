-- Discount bands per product category.
select p.category,
       case when s.discount = 0 then 'No discount' when s.discount <= 0.10 then '1-10%'
            when s.discount <= 0.20 then '11-20%' when s.discount <= 0.40 then '21-40%' else 'Over 40%' end as discount_band,
       cast(case when s.discount = 0 then 1 when s.discount <= 0.10 then 2 when s.discount <= 0.20 then 3
                 when s.discount <= 0.40 then 4 else 5 end as integer) as band_order,
       count(*) as sales_count,
       cast(sum(s.revenue) as decimal(38,2)) as revenue,
       cast(sum(s.profit) as decimal(38,2)) as profit,
       {ratio:sum(s.profit):sum(s.revenue):4} as profit_margin
from fct_sales s left join dim_product p on s.product_code = p.product_code
group by 1, 2, 3
