SELECT DISTINCT id AS loan_movement_id, loan_id, movement_id, created_at AS moved_at, updated_at AS source_updated_at
FROM loan_movement
