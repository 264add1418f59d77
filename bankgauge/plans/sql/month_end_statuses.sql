-- uses: clean_loans
-- The status of every loan at each of the thirteen month ends from 2024-12-31.
SELECT loan.loan_id, bank, month_end, coalesce(new_status, loan_status) AS status
FROM (
    SELECT *, last_day(DATE '2024-12-01' + to_months(unnest(range(13))::INT)) AS month_end
    FROM clean_loans
    WHERE bank IS NOT NULL
        AND loan_status IN ('Current', '30-day DPD', '60-day DPD', '90+ DPD', 'Written Off')
) AS loan
LEFT JOIN (
    SELECT * FROM loan_status_updates
    WHERE new_status IN ('Current', '30-day DPD', '60-day DPD', '90+ DPD', 'Written Off')
) AS notice ON notice.loan_id = loan.loan_id AND effective_date <= month_end
QUALIFY row_number() OVER (PARTITION BY loan.loan_id, month_end
    ORDER BY effective_date DESC, received_at DESC, update_id DESC) = 1
