-- Final customer-order fact: the order fact with customer names.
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
)
select * from fco
