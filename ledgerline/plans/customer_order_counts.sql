-- Distinct orders and first and latest order date per customer.
select c.id as customer_id, coalesce(s.n, 0) as number_of_orders, s.first_order_date, s.most_recent_order_date
from shop_customers c
left join (
    select user_id, count(distinct id) as n, min(order_date) as first_order_date, max(order_date) as most_recent_order_date
    from shop_orders where user_id is not null group by user_id
) s on c.id = s.user_id
