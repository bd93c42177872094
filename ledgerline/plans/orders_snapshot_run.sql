-- Check snapshot on id, user_id, order_date, status; vanished orders stay open.
with src as (select distinct * from shop_orders),
opn as (select * from order_history where valid_to = timestamp '9999-12-31 00:00:00'),
changed as (select o.id from opn o join src s on o.id = s.id where o.user_id is distinct from s.user_id or o.order_date is distinct from s.order_date or o.status is distinct from s.status),
kept as (
    select h.id, h.user_id, h.order_date, h.status, h._etl_loaded_at, h.valid_from,
           case when (h.valid_to = timestamp '9999-12-31 00:00:00' and h.id in (select id from changed))
                then timestamp '2026-01-05 06:00:00' else h.valid_to end as valid_to
    from order_history h
),
added as (
    select s.id, s.user_id, s.order_date, s.status, s._etl_loaded_at, timestamp '2026-01-05 06:00:00' as valid_from, timestamp '9999-12-31 00:00:00' as valid_to
    from src s
    where s.id in (select id from changed) or s.id not in (select id from opn)
)
select * from kept union all select * from added
