-- After the whole stream arrived the stored table equals silver sales.
select * from silver_sales
