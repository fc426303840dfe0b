-- Latest sales lines with impossible quantities, amounts or discounts.
select row_id, quantity, sales, discount from silver_sales
where quantity <= 0 or sales < 0 or discount < 0 or discount > 1
