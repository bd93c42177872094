-- Staged orders: renamed, row for row, repeats kept.
select id as order_id, user_id as customer_id, order_date as order_placed_at, status as order_status, _etl_loaded_at from shop_orders
