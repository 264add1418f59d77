-- uses: clean_loans
SELECT issue_year, issue_month, amount_band,
    list_position(['<10K', '10-50K', '50-200K', '200-500K', '500K+'], amount_band) AS band_position,
    count(*) AS loan_count, fsum(amount) / 1e6 AS exposure_mn,
    fsum(amount * interest_rate) / fsum(amount) AS weighted_rate, 100 * avg(is_npa) AS npa_rate_pct,
    sum(exposure_mn) OVER (PARTITION BY amount_band ORDER BY issue_year, issue_month)
        AS cumulative_exposure_mn
FROM clean_loans
WHERE issue_date IS NOT NULL
GROUP BY issue_year, issue_month, amount_band
