-- Orders whose distinct payments, every status, sum below zero dollars.
select orderid as order_id, sum(amount * 0.01) as total_amount
from (select distinct * from payments) p
group by orderid
having sum(amount * 0.01) < 0
