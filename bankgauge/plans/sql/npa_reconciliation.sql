-- uses: newest_kpis, clean_loans
SELECT bank,
    CASE WHEN has_statement AND has_loans THEN 'both' WHEN has_loans THEN 'loans'
        ELSE 'financials' END AS found_in,
    period, npa_ratio_pct AS reported_npa_pct, count_npa_pct, amount_npa_pct,
    round_even(round((amount_npa_pct - npa_ratio_pct) * 1000, 6), 0) / 1000 AS gap_pct
FROM (SELECT *, true AS has_statement FROM newest_kpis)
FULL JOIN (
    SELECT bank, true AS has_loans, 100 * avg(is_npa) AS count_npa_pct,
        100 * fsum(amount * is_npa) / fsum(amount) AS amount_npa_pct
    FROM clean_loans
    WHERE bank IS NOT NULL
    GROUP BY bank) USING (bank)
