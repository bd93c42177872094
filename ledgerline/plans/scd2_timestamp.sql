-- Timestamp snapshot: change when the source load time is later than the open version's.
with src as (select distinct * from shop_orders),
opn as (select * from order_history where valid_to = timestamp '9999-12-31 00:00:00'),
changed as (select o.id, s._etl_loaded_at as t from opn o join src s on o.id = s.id where s._etl_loaded_at > o._etl_loaded_at),
kept as (
    select h.id, h.user_id, h.order_date, h.status, h._etl_loaded_at, h.valid_from,
           case when h.valid_to = timestamp '9999-12-31 00:00:00' and c.id is not null then c.t else h.valid_to end as valid_to
    from order_history h left join changed c on h.id = c.id and h.valid_to = timestamp '9999-12-31 00:00:00'
),
added as (
    select s.id, s.user_id, s.order_date, s.status, s._etl_loaded_at, s._etl_loaded_at as valid_from, timestamp '9999-12-31 00:00:00' as valid_to
    from src s
    where s.id in (select id from changed) or s.id not in (select id from opn)
)
select * from kept union all select * from added
