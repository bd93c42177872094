-- Per-column agreement of the legacy query (a) and the final fact (b) by order id.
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
select 'order_id' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_id is not distinct from b.order_id) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_id is null and b.order_id is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_id is not null and b.order_id is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_id <> b.order_id) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'customer_id' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_id is not distinct from b.customer_id) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_id is null and b.customer_id is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_id is not null and b.customer_id is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_id <> b.customer_id) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'order_placed_at' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_placed_at is not distinct from b.order_placed_at) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_placed_at is null and b.order_placed_at is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_placed_at is not null and b.order_placed_at is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_placed_at <> b.order_placed_at) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'order_status' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_status is not distinct from b.order_status) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_status is null and b.order_status is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_status is not null and b.order_status is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.order_status <> b.order_status) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'total_amount_paid' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.total_amount_paid is not distinct from b.total_amount_paid) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.total_amount_paid is null and b.total_amount_paid is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.total_amount_paid is not null and b.total_amount_paid is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.total_amount_paid <> b.total_amount_paid) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'payment_finalized_date' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.payment_finalized_date is not distinct from b.payment_finalized_date) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.payment_finalized_date is null and b.payment_finalized_date is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.payment_finalized_date is not null and b.payment_finalized_date is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.payment_finalized_date <> b.payment_finalized_date) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'customer_first_name' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_first_name is not distinct from b.customer_first_name) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_first_name is null and b.customer_first_name is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_first_name is not null and b.customer_first_name is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_first_name <> b.customer_first_name) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'customer_last_name' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_last_name is not distinct from b.customer_last_name) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_last_name is null and b.customer_last_name is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_last_name is not null and b.customer_last_name is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_last_name <> b.customer_last_name) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'transaction_seq' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.transaction_seq is not distinct from b.transaction_seq) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.transaction_seq is null and b.transaction_seq is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.transaction_seq is not null and b.transaction_seq is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.transaction_seq <> b.transaction_seq) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'customer_sales_seq' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_sales_seq is not distinct from b.customer_sales_seq) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_sales_seq is null and b.customer_sales_seq is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_sales_seq is not null and b.customer_sales_seq is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.customer_sales_seq <> b.customer_sales_seq) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'nvsr' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.nvsr is not distinct from b.nvsr) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.nvsr is null and b.nvsr is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.nvsr is not null and b.nvsr is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.nvsr <> b.nvsr) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'running_clv' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.running_clv is not distinct from b.running_clv) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.running_clv is null and b.running_clv is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.running_clv is not null and b.running_clv is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.running_clv <> b.running_clv) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
union all
select 'fdos' as column_name,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.fdos is not distinct from b.fdos) as perfect_match,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.fdos is null and b.fdos is not null) as null_in_a,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.fdos is not null and b.fdos is null) as null_in_b,
       count(*) filter (where a.order_id is null) as missing_from_a,
       count(*) filter (where b.order_id is null) as missing_from_b,
       count(*) filter (where a.order_id is not null and b.order_id is not null and a.fdos <> b.fdos) as conflicting_values
from legacy a full join fco b on a.order_id = b.order_id
