-- First snapshot: every distinct order row as version one.
select distinct id, user_id, order_date, status, _etl_loaded_at, timestamp '2026-01-05 06:00:00' as valid_from, timestamp '9999-12-31 00:00:00' as valid_to from shop_orders
