-- Closed stays per status: runs of equal status found with lag.
with h as (
    select id, status, valid_from, valid_to,
           case when row_number() over w > 1 and (lag(status) over w) is not distinct from status then 0 else 1 end as brk
    from order_history
    window w as (partition by id order by valid_from)
),
runs as (
    select *, sum(brk) over (partition by id order by valid_from rows between unbounded preceding and current row) as run
    from h
),
stays as (
    select id, status, run, min(valid_from) as started, arg_max(valid_to, valid_from) as ended
    from runs group by id, status, run
)
select status, count(*) as stays,
       avg((epoch_us(ended) - epoch_us(started)) / 3600000000.0) as avg_hours,
       max((epoch_us(ended) - epoch_us(started)) / 3600000000.0) as max_hours
from stays where ended <> timestamp '9999-12-31 00:00:00'
group by status
