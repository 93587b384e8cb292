SELECT *,
    (SELECT coalesce(sum(s.due_amount), 0) FROM stg_repayment_schedule s WHERE due_date = date_day) AS due_amount,
    (SELECT coalesce(sum(p.paid_amount), 0) FROM stg_repayment p WHERE paid_date = date_day) AS paid_amount
FROM dim_date
