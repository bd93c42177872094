-- Versions of orders 100 to 104, by id then valid_from.
select * from order_history where id between 100 and 104 order by id, valid_from
