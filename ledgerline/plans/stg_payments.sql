-- Staged payments in dollars, row for row.
select orderid as order_id, id as payment_id, paymentmethod as payment_method, status as payment_status,
       amount * 0.01 as payment_amount, created as payment_created_at, _batched_at
from payments
