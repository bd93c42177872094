-- Rows in only one of the legacy query (a) and the final fact (b), as multisets.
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
fco as (
    select f.order_id, f.customer_id, f.order_placed_at, f.order_status,
           f.total_order_amount as total_amount_paid, f.payment_finalized_date,
           c.first_name as customer_first_name, c.last_name as customer_last_name,
           f.transaction_seq, f.customer_sales_seq, f.nvsr, f.running_clv, f.fdos
    from f left join shop_customers c on f.customer_id = c.id
),
lorders as (select distinct * from shop_orders),
paid as (
    select orderid as order_id, max(created) as payment_finalized_date,
           sum(amount * 0.01) as total_amount_paid
    from (select distinct * from payments) p
    where orderid is not null and status <> 'fail'
    group by orderid
),
firsts as (
    select c.id as customer_id, min(o.order_date) as fdos
    from shop_customers c join lorders o on o.user_id = c.id
    group by c.id
),
base as (
    select o.id as order_id, o.user_id as customer_id, o.order_date as order_placed_at,
           o.status as order_status, p.total_amount_paid, p.payment_finalized_date,
           c.first_name as customer_first_name, c.last_name as customer_last_name,
           row_number() over (order by o.id) as transaction_seq,
           row_number() over (partition by o.user_id order by o.id) as customer_sales_seq,
           fi.fdos
    from lorders o
    left join paid p on o.id = p.order_id
    left join shop_customers c on o.user_id = c.id
    left join firsts fi on o.user_id = fi.customer_id
),
clv as (
    select b.order_id, sum(t.total_amount_paid) as running_clv
    from base b join base t on b.customer_id = t.customer_id and t.order_id <= b.order_id
    group by b.order_id
),
legacy as (
    select b.order_id, b.customer_id, b.order_placed_at, b.order_status, b.total_amount_paid,
           b.payment_finalized_date, b.customer_first_name, b.customer_last_name,
           b.transaction_seq, b.customer_sales_seq,
           case when b.order_placed_at = b.fdos then 'new' else 'return' end as nvsr,
           clv.running_clv, b.fdos
    from base b left join clv on b.order_id = clv.order_id
)
select *, 'a' as side from (select order_id, customer_id, order_placed_at, order_status, total_amount_paid, payment_finalized_date, customer_first_name, customer_last_name, transaction_seq, customer_sales_seq, nvsr, running_clv, fdos from legacy except all select order_id, customer_id, order_placed_at, order_status, total_amount_paid, payment_finalized_date, customer_first_name, customer_last_name, transaction_seq, customer_sales_seq, nvsr, running_clv, fdos from fco) x
union all
select *, 'b' as side from (select order_id, customer_id, order_placed_at, order_status, total_amount_paid, payment_finalized_date, customer_first_name, customer_last_name, transaction_seq, customer_sales_seq, nvsr, running_clv, fdos from fco except all select order_id, customer_id, order_placed_at, order_status, total_amount_paid, payment_finalized_date, customer_first_name, customer_last_name, transaction_seq, customer_sales_seq, nvsr, running_clv, fdos from legacy) y
