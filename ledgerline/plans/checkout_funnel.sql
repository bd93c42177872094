-- Weekly checkout funnel: how far customers went within seven days of their first product view of the week.
with events as (
    select * from (select *, row_number() over (partition by id order by _loaded_at desc) as rn from shop_events) x
    where rn = 1 and customer_id is not null
),
entered as (
    select customer_id, cast(date_trunc('week', occurred_at) as date) as week, min(occurred_at) as viewed
    from events where event_type = 'product_view' group by all
),
carted as (
    select v.*, (select min(occurred_at) from events e where e.customer_id = v.customer_id and event_type = 'add_to_cart'
                 and occurred_at >= v.viewed and occurred_at < v.viewed + interval 168 hours) as carted
    from entered v
),
checked_out as (
    select v.*, (select min(occurred_at) from events e where e.customer_id = v.customer_id and event_type = 'checkout_started'
                 and occurred_at >= v.carted and occurred_at < v.viewed + interval 168 hours) as checked_out
    from carted v
),
ordered as (
    select v.*, (select min(occurred_at) from events e where e.customer_id = v.customer_id and event_type = 'order_placed'
                 and occurred_at >= v.checked_out and occurred_at < v.viewed + interval 168 hours) as ordered
    from checked_out v
),
paid as (
    select v.*, (select min(occurred_at) from events e where e.customer_id = v.customer_id and event_type = 'payment_submitted'
                 and occurred_at >= v.ordered and occurred_at < v.viewed + interval 168 hours) as paid
    from ordered v
)
select week, count(*) as viewed, count(carted) as carted, count(checked_out) as checked_out, count(ordered) as ordered, count(paid) as paid
from paid group by week
