-- Source checks graded by severity and thresholds.
with counts as (
    select 'unique_orders_id' as check_name, 'error' as severity, 0 as warn_above, 0 as error_above,
           (select count(*) from (select id from shop_orders where id is not null group by id having count(*) > 1) x) as failures
    union all
    select 'not_null_orders_user_id', 'warn', 0, 0, (select count(*) from shop_orders where user_id is null)
    union all
    select 'accepted_values_orders_status', 'error', 0, 100,
           (select count(*) from shop_orders where status is not null and status not in ('placed', 'shipped', 'completed', 'return_pending', 'returned'))
    union all
    select 'relationships_orders_user_id', 'error', 0, 0,
           (select count(*) from shop_orders o where user_id is not null
                and not exists (select 1 from shop_customers c where c.id = o.user_id))
    union all
    select 'unique_payments_id', 'error', 0, 0,
           (select count(*) from (select id from payments where id is not null group by id having count(*) > 1) x)
    union all
    select 'payment_total_not_negative', 'error', 0, 0,
           (select count(*) from (select orderid from (select distinct * from payments) p
                                  group by orderid having sum(amount * 0.01) < 0) x)
)
select check_name, failures,
       case when severity = 'error' and failures > error_above then 'error'
            when failures > warn_above then 'warn' else 'pass' end as status
from counts
