-- Products with negative lifetime profit.
select product_code, product_name, category, sales_line_count, revenue, profit, profit_margin, weighted_average_discount
from mart_product_performance where profit < 0
