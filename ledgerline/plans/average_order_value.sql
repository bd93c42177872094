-- Lifetime value per order, rounded half away from zero to 6 places, by exact integer arithmetic.
with dorders as (select distinct * from shop_orders),
drollup as (
    select orderid as order_id,
           sum(case when status <> 'fail' then amount * 0.01 end) as total_order_amount
    from (select distinct * from payments) p
    where orderid is not null
    group by orderid
),
stats as (
    select o.user_id as customer_id, min(o.order_date) as first_order_date,
           max(o.order_date) as most_recent_order_date, count(*) as number_of_orders,
           sum(r.total_order_amount) as lifetime_value
    from dorders o left join drollup r on o.id = r.order_id
    where o.user_id is not null
    group by o.user_id
),
dim as (
    select c.id as customer_id, c.first_name as customer_first_name, c.last_name as customer_last_name,
           s.first_order_date, s.most_recent_order_date,
           coalesce(s.number_of_orders, 0) as number_of_orders,
           coalesce(s.lifetime_value, 0) as lifetime_value
    from shop_customers c left join stats s on c.id = s.customer_id
),
scaled as (
    select customer_id, number_of_orders as n, cast(lifetime_value * 100 as hugeint) * 10000 as x from dim
)
select customer_id,
       case when n = 0 then null
            else (sign(x) * ((abs(x) * 2 + n) // (2 * n))) * 0.000001 end as average_order_value
from scaled
