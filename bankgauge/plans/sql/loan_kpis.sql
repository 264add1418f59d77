-- uses: clean_loans
SELECT *,
    CASE WHEN npa_rate_pct < 1.5 THEN 'Healthy' WHEN npa_rate_pct < 3 THEN 'Watch'
        ELSE 'Stressed' END AS portfolio_health
FROM (
    SELECT bank, count(*) AS total_loans,
        round_even(round(fsum(amount) / 1e6 * 100, 7), 0) / 100 AS total_exposure_mn,
        round_even(round(favg(amount), 9), 0) AS avg_loan_size,
        round_even(round(favg(interest_rate) * 100, 7), 0) / 100 AS avg_interest_rate,
        sum(is_npa)::BIGINT AS npa_count,
        round_even(round(avg(is_npa) * 100 * 100, 7), 0) / 100 AS npa_rate_pct
    FROM clean_loans
    WHERE bank IS NOT NULL
    GROUP BY bank)
