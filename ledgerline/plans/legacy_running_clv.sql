-- Legacy lifetime value by the triangular self-join.
with orders as (select distinct id, user_id from shop_orders),
paid as (
    select orderid as order_id, sum(amount * 0.01) as total_amount_paid
    from (select distinct * from payments) p
    where orderid is not null and status <> 'fail'
    group by orderid
),
base as (
    select o.id as order_id, o.user_id as customer_id, p.total_amount_paid
    from orders o left join paid p on o.id = p.order_id
)
select b.order_id, sum(t.total_amount_paid) as clv_bad
from base b left join base t on b.customer_id = t.customer_id and t.order_id <= b.order_id
group by b.order_id
