-- uses: financial_kpis, newest_kpis, scorecard_history, loan_kpis
SELECT bank, revenue_bn, net_income_bn,
    (SELECT arg_max(past.profit_margin_pct, past.year * 4 + past.quarter)
        FROM financial_kpis AS past
        WHERE past.bank = newest_kpis.bank AND past.profit_margin_pct IS NOT NULL
    ) AS profit_margin_pct,
    cost_to_income, npa_ratio_pct, roe_pct, capital_ratio_pct, npa_health, basel_status,
    profitability_rating, npa_rate_pct, portfolio_health, total_exposure_mn, overall_health_score,
    overall_rating
FROM newest_kpis
JOIN scorecard_history USING (bank, year, quarter)
JOIN loan_kpis USING (bank)
