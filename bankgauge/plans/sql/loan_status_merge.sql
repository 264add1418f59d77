-- uses: clean_loans
SELECT loan_id, bank, amount, coalesce(new_status, loan_status) AS loan_status,
    if(coalesce(new_status, loan_status) IN ('90+ DPD', 'Written Off'), 1, 0) AS is_npa,
    effective_date AS status_date, update_id
FROM clean_loans
LEFT JOIN (
    SELECT * FROM loan_status_updates
    WHERE effective_date IS NOT NULL
        AND new_status IN ('Current', '30-day DPD', '60-day DPD', '90+ DPD', 'Written Off')
    QUALIFY row_number() OVER (
        PARTITION BY loan_id ORDER BY effective_date DESC, received_at DESC, update_id DESC) = 1
) USING (loan_id)
