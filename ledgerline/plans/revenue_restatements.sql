-- Revenue of each sales month as known at the start and the end of each month of loading, where the two differ.
with images as (
    select *, 0 as feed from (select distinct * from payments) p
    union all
    select *, 1 as feed from (select distinct * from payment_updates) u
),
valid as (
    select *, lead(_batched_at) over (partition by id order by _batched_at, feed) as replaced_at from images
),
cuts as (
    select cast(unnest(generate_series(date_trunc('month', min(_batched_at)), date_trunc('month', max(_batched_at)) + interval 1 month,
                                       interval 1 month)) as timestamp) as t
    from images
),
sales as (select distinct date_trunc('month', created) as sales_month from images where created is not null),
known as (
    select s.sales_month, c.t,
           coalesce(sum(v.amount * 0.01), 0) as revenue
    from sales s cross join cuts c
    left join valid v on date_trunc('month', v.created) = s.sales_month and v.status = 'success'
                     and v._batched_at < c.t and (v.replaced_at is null or v.replaced_at >= c.t)
    group by s.sales_month, c.t
)
select cast(a.sales_month as date) as sales_month, cast(a.t as date) as load_month,
       cast(a.revenue as decimal(38, 2)) as revenue_before, cast(b.revenue as decimal(38, 2)) as revenue_after
from known a join known b on a.sales_month = b.sales_month and b.t = a.t + interval 1 month
where a.revenue <> b.revenue
