-- uses: clean_financials
SELECT bank, year, quarter, revenue_bn, net_income_bn, cost_to_income, npa_ratio_pct, roe_pct,
    npa_health
FROM clean_financials
QUALIFY year = max(year) OVER (PARTITION BY bank)
    AND quarter = max(quarter) OVER (PARTITION BY bank)
