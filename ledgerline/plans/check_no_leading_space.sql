-- Staff rows whose email starts with Unicode white space.
select employee_id, email from employees where regexp_matches(email, '^[\p{Z}\t\n\x0B\f\r\x{85}]')
