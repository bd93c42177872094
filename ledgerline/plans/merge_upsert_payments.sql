-- Distinct payments with every id of the feed replaced by its latest image.
with updates as (
    select id, orderid, paymentmethod, status, amount, created, _batched_at from (
        select *, row_number() over (partition by id order by _batched_at desc) as rn from payment_updates
    ) x where rn = 1
),
target as (select distinct * from payments)
select * from target where id not in (select id from updates)
union all
select * from updates
