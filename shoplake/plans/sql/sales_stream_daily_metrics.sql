-- After the whole stream arrived the stored daily mart equals the batch mart.
select * from mart_sales_daily
