-- Every delivery of the payment feed with its outcome at the quality gate.
with rows as (
    select distinct *,
           coalesce(status not in ('success', 'fail'), false) as bad_status,
           coalesce(paymentmethod not in ('bank_transfer', 'coupon', 'credit_card', 'gift_card'), false) as bad_method
    from payment_updates
),
sound as (select id, max(_batched_at) as latest from rows where not bad_status and not bad_method group by id)
select r.id, r._batched_at,
       case when bad_status or bad_method then 'quarantined' when r._batched_at = s.latest then 'merged' else 'superseded' end as outcome,
       bad_status, bad_method
from rows r left join sound s on r.id = s.id
