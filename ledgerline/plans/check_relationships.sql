-- Order customers missing from the customer table, with row counts.
select user_id, count(*) as n_records from shop_orders o
where user_id is not null and not exists (select 1 from shop_customers c where c.id = o.user_id)
group by user_id
