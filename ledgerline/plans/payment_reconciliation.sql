-- Orders that do not settle with the payments as they stand after the feed.
with images as (
    select *, 0 as feed from (select distinct * from payments) p
    union all
    select *, 1 as feed from (select distinct * from payment_updates) u
),
standing as (
    select * from (select *, row_number() over (partition by id order by _batched_at desc, feed desc) as rn from images) x
    where rn = 1 and status is not null and status <> 'fail'
),
orders as (select distinct id, status from shop_orders),
found as (
    select orderid as order_id, 'unknown_order' as issue, null as order_status, count(*) as n_payments, sum(amount * 0.01) as total_amount
    from standing where orderid is null or orderid not in (select id from orders) group by orderid
    union all
    select o.id, 'unpaid', o.status, 0, null from orders o where o.id not in (select orderid from standing where orderid is not null)
    union all
    select o.id, 'not_refunded', o.status, count(*), sum(s.amount * 0.01)
    from orders o join standing s on s.orderid = o.id where o.status = 'returned' group by o.id, o.status having sum(s.amount) > 0
)
select order_id, issue, order_status, n_payments, cast(total_amount as decimal(38, 2)) as total_amount from found
