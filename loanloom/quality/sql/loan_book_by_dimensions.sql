SELECT entity_type, loan_type_group, channel_type, status_name, count(*) AS loans,
    coalesce(sum(nominal_loan), 0) AS nominal_loan, coalesce(sum(outstanding_principal), 0) AS outstanding_principal
FROM fact_loan
JOIN dim_loan_type USING (loan_type_id)
JOIN dim_partner USING (partner_id)
JOIN dim_customer ON customer_key = borrower_customer_key
JOIN dim_movement_status ON movement_id = current_movement_id
GROUP BY ALL
