-- Order ids held by more than one row.
select id, count(*) as n_records from shop_orders where id is not null group by id having count(*) > 1
