-- Lines of the dashboard's opening filter set: the whole date range, no filters.
select * from enriched_sales
where order_date between (select min(order_date) from fct_sales) and (select max(order_date) from fct_sales)
