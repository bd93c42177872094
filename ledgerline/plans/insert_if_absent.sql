-- Distinct payments plus the latest image of each feed id they lack.
with updates as (
    select id, orderid, paymentmethod, status, amount, created, _batched_at from (
        select *, row_number() over (partition by id order by _batched_at desc) as rn from payment_updates
    ) x where rn = 1
),
target as (select distinct * from payments)
select * from target
union all
select * from updates where id not in (select id from target)
