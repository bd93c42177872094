-- Every 97th successful payment flipped to fail and stamped with the run time.
select id, orderid, paymentmethod,
       case when id % 97 = 0 and status = 'success' then 'fail' else status end as status,
       amount, created,
       case when id % 97 = 0 and status = 'success' then timestamp '2026-03-01 00:00:00' else _batched_at end as _batched_at
from payments
