-- Open versions of the stored order history.
select * from order_history where valid_to = timestamp '9999-12-31 00:00:00'
