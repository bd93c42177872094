-- Order statuses outside the allowed set, with row counts.
select status, count(*) as n_records from shop_orders where status is not null and status not in ('placed', 'shipped', 'completed', 'return_pending', 'returned') group by status
