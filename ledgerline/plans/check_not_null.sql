-- Orders without a customer, as stored.
select * from shop_orders where user_id is null
