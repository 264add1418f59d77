-- uses: clean_loans
SELECT bank,
    row_number() OVER (PARTITION BY bank ORDER BY amount DESC, loan_id)::INT AS exposure_rank,
    loan_id, loan_type, amount, is_npa,
    100 * amount / sum(amount) OVER (PARTITION BY bank) AS book_share_pct
FROM clean_loans
WHERE bank IS NOT NULL
QUALIFY exposure_rank <= 10
