-- Payment rollup per order over distinct payments: settled total and date, latest load of all.
select orderid as order_id,
       max(case when status <> 'fail' then created end) as payment_finalized_date,
       sum(case when status <> 'fail' then amount * 0.01 end) as total_order_amount,
       max(_batched_at) as _batched_at
from (select distinct * from payments) p
where orderid is not null
group by orderid
