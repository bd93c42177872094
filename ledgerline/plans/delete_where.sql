-- Payments without the rows whose status is exactly 'fail'.
select * from payments where status is null or status <> 'fail'
