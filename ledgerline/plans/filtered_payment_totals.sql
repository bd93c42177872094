-- Legacy totals: settled distinct payments per order; all-failed orders have no row.
select orderid as order_id, max(created) as payment_finalized_date, sum(amount * 0.01) as total_amount_paid
from (select distinct * from payments) p
where orderid is not null and status <> 'fail'
group by orderid
