-- Versions of each status in force at the midnight that ends each day.
with days as (
    select cast(unnest(generate_series(min(valid_from)::date, max(valid_from)::date, interval 1 day)) as date) as day
    from order_history
),
statuses as (select distinct status from order_history)
select d.day, s.status, count(h.id) as n_orders
from days d cross join statuses s
left join order_history h on h.status = s.status and h.valid_from <= d.day + interval 1 day and h.valid_to > d.day + interval 1 day
group by d.day, s.status
