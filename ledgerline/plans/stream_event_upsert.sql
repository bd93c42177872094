-- The latest delivery of every event id.
select * exclude (rn) from (
    select *, row_number() over (partition by id order by _loaded_at desc) as rn from shop_events
) x where rn = 1
