SELECT DISTINCT ON (loan_id) * FROM loan ORDER BY updated_at DESC, COLUMNS(*) DESC NULLS LAST
