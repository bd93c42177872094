-- Orders flagged when placed on a US federal holiday or its observed day.
with years as (select range as y from range(2000, 2041)),
fixed_rules(m, d, since) as (values (1, 1, 0), (6, 19, 2021), (7, 4, 0), (11, 11, 0), (12, 25, 0)),
fixed as (select make_date(y, m, d) as day from years, fixed_rules where y >= since),
observed as (
    select day from fixed
    union select day - 1 from fixed where dayofweek(day) = 6
    union select day + 1 from fixed where dayofweek(day) = 0
),
nth_rules(m, wd, n) as (values (1, 1, 3), (2, 1, 3), (9, 1, 1), (10, 1, 2), (11, 4, 4)),
nth as (
    select make_date(y, m, 1) + cast(((wd - dayofweek(make_date(y, m, 1)) + 7) % 7) + 7 * (n - 1) as integer) as day
    from years, nth_rules
),
memorial as (
    select last_day(make_date(y, 5, 1)) - cast((dayofweek(last_day(make_date(y, 5, 1))) - 1 + 7) % 7 as integer) as day
    from years
),
holidays as (select day from observed union select day from nth union select day from memorial),
orders as (select distinct id, order_date from shop_orders)
select id as order_id, order_date,
       case when order_date is null then null else order_date in (select day from holidays) end as is_holiday
from orders
