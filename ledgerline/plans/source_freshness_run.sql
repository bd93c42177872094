-- Age of the newest load per source, graded against its limits.
with newest as (
    select 'orders' as source_name, max(_etl_loaded_at) as max_loaded_at, 24 as warn_h, 48 as error_h from shop_orders
    union all
    select 'payments', max(_batched_at), 12, 24 from payments
),
aged as (
    select *, cast(floor((epoch_us(timestamp '2026-01-05 12:00:00') - epoch_us(max_loaded_at)) / 1000000.0) as bigint) as age_seconds
    from newest
)
select source_name, max_loaded_at, age_seconds,
       case when age_seconds is null then 'error'
            when age_seconds > error_h * 3600 then 'error'
            when age_seconds > warn_h * 3600 then 'warn' else 'pass' end as status
from aged
