-- Every day from the earliest to the latest order date.
select cast(d.range as date) as date_day
from (select min(order_date) as lo, max(order_date) as hi from shop_orders) b,
     range(b.lo, b.hi + interval 1 day, interval 1 day) d
