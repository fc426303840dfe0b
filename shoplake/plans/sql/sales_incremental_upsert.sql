-- After all loads are merged the stored table equals silver sales.
select * from silver_sales
