SELECT repayment_id, schedule_id, loan_id, installment_no, paid_date, allocated_amount, allocated_principal,
    allocated_interest
FROM int_repayment_allocation
