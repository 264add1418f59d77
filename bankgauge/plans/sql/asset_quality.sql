-- uses: bank_scorecard, newest_kpis, loan_kpis
SELECT bank, npa_ratio_pct, npa_health, npa_trend, total_exposure_mn, npa_count, portfolio_health,
    CASE WHEN npa_ratio_pct < 2 THEN 'green' WHEN npa_ratio_pct < 4 THEN 'amber'
        ELSE 'red' END AS npa_colour,
    CASE npa_health WHEN 'Healthy' THEN 'green' WHEN 'Watch' THEN 'amber'
        ELSE 'red' END AS health_colour
FROM bank_scorecard
JOIN (SELECT bank, npa_trend FROM newest_kpis) USING (bank)
JOIN (SELECT bank, npa_count FROM loan_kpis) USING (bank)
