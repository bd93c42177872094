-- Customers of each first-order month, by how many months later they order.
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
c as (
    select f.customer_id, f.total_order_amount, date_trunc('month', f.fdos) as cohort_month,
           date_diff('month', date_trunc('month', f.fdos), date_trunc('month', f.order_placed_at)) as months_since
    from f
    where f.order_placed_at is not null and f.customer_id is not null
      and f.customer_id not in (select customer_id from employees where customer_id is not null)
),
sizes as (select cohort_month, count(distinct customer_id) as cohort_size from c group by 1)
select cast(c.cohort_month as date) as cohort_month, months_since, any_value(cohort_size) as cohort_size,
       count(distinct customer_id) as active_customers, count(*) as n_orders,
       cast(coalesce(sum(total_order_amount), 0) as decimal(38, 2)) as revenue,
       cast(round(count(distinct customer_id)::double / any_value(cohort_size), 6) as decimal(38, 6)) as retention
from c join sizes on c.cohort_month = sizes.cohort_month
group by c.cohort_month, months_since
