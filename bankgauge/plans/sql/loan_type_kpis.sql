-- uses: clean_loans
SELECT bank, loan_type, count(*) AS loan_count,
    round_even(round(fsum(amount) / 1e6 * 100, 7), 0) / 100 AS exposure_mn,
    round_even(round(avg(is_npa) * 100 * 100, 7), 0) / 100 AS npa_rate_pct,
    round_even(round(favg(interest_rate) * 100, 7), 0) / 100 AS avg_rate
FROM clean_loans
WHERE bank IS NOT NULL AND loan_type IS NOT NULL
GROUP BY bank, loan_type
