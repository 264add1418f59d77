-- uses: clean_financials
SELECT bank, year, quarter, revenue_bn, net_income_bn, cost_to_income, npa_ratio_pct, roe_pct,
    capital_ratio_pct, npa_health, profit_margin_pct
FROM clean_financials
