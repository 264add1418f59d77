-- uses: clean_loans
SELECT bank, count(*) AS total_loans,
    round(round(fsum(amount) / 1e6 * 100, 7)) / 100 AS total_exposure_mn,
    round(round(favg(interest_rate) * 100, 7)) / 100 AS avg_rate,
    round(round(avg(is_npa) * 100 * 100, 7)) / 100 AS npa_pct,
    sum(is_npa)::BIGINT AS npa_count
FROM clean_loans
GROUP BY bank
