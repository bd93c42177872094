-- Global 1..N numbering of distinct order ids.
select id as order_id, row_number() over (order by id) as transaction_seq from (select distinct id from shop_orders) o
