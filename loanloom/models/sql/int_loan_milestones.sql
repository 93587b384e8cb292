SELECT loan_id,
    min(created_at) FILTER (status_name = 'requested') AS requested_at,
    min(created_at) FILTER (status_name = 'approved') AS approved_at,
    min(created_at) FILTER (status_name = 'rejected') AS rejected_at,
    min(created_at) FILTER (status_name = 'cancelled') AS cancelled_at,
    min(created_at) FILTER (status_name = 'funding') AS funding_at,
    min(created_at) FILTER (status_name = 'disbursed') AS disbursed_at,
    min(created_at) FILTER (status_name = 'repaid') AS repaid_at,
    min(created_at) FILTER (status_name = 'written_off') AS written_off_at,
    last(movement_id ORDER BY created_at, lifecycle_order, movement_id) AS current_movement_id,
    last(status_name ORDER BY created_at, lifecycle_order, movement_id) AS current_status_name,
    coalesce(repaid_at, written_off_at, rejected_at, cancelled_at) AS closed_at
FROM loan_movement
JOIN dim_movement_status USING (movement_id)
GROUP BY loan_id
