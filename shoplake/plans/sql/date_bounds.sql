-- First and last order date of the fact.
select min(order_date) as minimum_date, max(order_date) as maximum_date from fct_sales
