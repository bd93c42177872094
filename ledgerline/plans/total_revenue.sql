-- Dollars over distinct payments whose status is exactly 'success'.
select sum(amount * 0.01) as total_revenue from (select distinct * from payments) p where status = 'success'
