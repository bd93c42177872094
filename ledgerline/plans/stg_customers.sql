-- Staged customers: three columns renamed, row for row.
select id as customer_id, first_name as customer_first_name, last_name as customer_last_name from shop_customers
