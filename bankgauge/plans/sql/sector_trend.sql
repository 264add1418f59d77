-- uses: clean_financials, scorecard_history
SELECT year, quarter, count(*) AS bank_count, fsum(revenue_bn) AS total_revenue_bn,
    avg(npa_ratio_pct) AS avg_npa_pct, avg(capital_ratio_pct) AS avg_capital_pct,
    avg(roe_pct) AS avg_roe_pct, avg(overall_health_score) AS avg_health_score,
    count(*) FILTER (overall_rating = 'Strong') AS strong_banks,
    count(*) FILTER (overall_rating IN ('Weak', 'Critical')) AS stressed_banks
FROM clean_financials
JOIN scorecard_history USING (bank, year, quarter)
GROUP BY year, quarter
