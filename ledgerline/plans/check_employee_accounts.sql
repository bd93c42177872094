-- Failure counts of the staff seed's seven checks.
select 'unique_employee_id' as check_name, count(*) as failures from (select employee_id from employees where employee_id is not null group by 1 having count(*) > 1) x
union all select 'unique_email', count(*) from (select email from employees where email is not null group by 1 having count(*) > 1) x
union all select 'unique_customer_id', count(*) from (select customer_id from employees where customer_id is not null group by 1 having count(*) > 1) x
union all select 'not_null_employee_id', count(*) filter (where employee_id is null) from employees
union all select 'not_null_email', count(*) filter (where email is null) from employees
union all select 'not_null_customer_id', count(*) filter (where customer_id is null) from employees
union all select 'relationships_customer_id', count(*) from employees e
    where customer_id is not null and not exists (select 1 from shop_customers c where c.id = e.customer_id)
