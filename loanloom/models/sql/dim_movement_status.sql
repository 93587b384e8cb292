SELECT status.code AS movement_id, lower(trim(status.label, ' ')) AS source_description,
    coalesce(stage.label, 'unmapped') AS status_name, coalesce(stage.lifecycle_order, 99) AS lifecycle_order,
    stage.is_terminal IS TRUE AS is_terminal, stage.is_active_book IS TRUE AS is_active_book
FROM code_lookup status
LEFT JOIN code_lookup stage ON stage.code_set = 'status_map' AND stage.code = lower(trim(status.label, ' '))
WHERE status.code_set = 'movement_status' AND status.code <> 'UNKNOWN'
UNION ALL
VALUES ('UNKNOWN', 'unknown', 'unknown', 99, false, false)
