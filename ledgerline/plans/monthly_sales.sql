-- Orders, revenue, average order value and growth of every month from the first order to the last.
with orders as (select distinct * from shop_orders),
rollup as (
    select orderid as order_id,
           max(case when status <> 'fail' then created end) as payment_finalized_date,
           sum(case when status <> 'fail' then amount * 0.01 end) as total_order_amount
    from (select distinct * from payments) p
    where orderid is not null
    group by orderid
),
f as (
    select o.id as order_id, o.user_id as customer_id, o.order_date as order_placed_at,
           o.status as order_status, r.total_order_amount, r.payment_finalized_date,
           row_number() over (order by o.id) as transaction_seq,
           row_number() over (partition by o.user_id order by o.id) as customer_sales_seq,
           case when row_number() over (partition by o.user_id order by o.order_date asc nulls last, o.id) = 1
                then 'new' else 'return' end as nvsr,
           min(o.order_date) over (partition by o.user_id) as fdos,
           sum(r.total_order_amount) over (partition by o.user_id order by o.order_date asc nulls last, o.id
                                           rows between unbounded preceding and current row) as running_clv
    from orders o left join rollup r on o.id = r.order_id
),
months as (
    select cast(unnest(generate_series(date_trunc('month', min(order_placed_at)), date_trunc('month', max(order_placed_at)),
                                       interval 1 month)) as date) as month
    from f
),
sums as (
    select m.month, count(*) filter (where f.nvsr = 'new') as new_orders, count(*) filter (where f.nvsr = 'return') as return_orders,
           coalesce(sum(f.total_order_amount), 0) as revenue
    from months m left join f on date_trunc('month', f.order_placed_at) = m.month
    group by m.month
),
lagged as (select *, lag(revenue) over (order by month) as before from sums)
select month, new_orders, return_orders, cast(revenue as decimal(38, 2)) as revenue,
       cast(round(revenue::double / nullif(new_orders + return_orders, 0), 6) as decimal(38, 6)) as average_order_value,
       cast(round((revenue - before)::double / nullif(before, 0)::double, 6) as decimal(38, 6)) as revenue_growth
from lagged
