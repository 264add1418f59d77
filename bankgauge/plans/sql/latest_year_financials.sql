-- uses: financial_kpis
SELECT bank, year, quarter, revenue_bn, net_income_bn, cost_to_income, npa_ratio_pct, roe_pct,
    capital_ratio_pct, basel_status, npa_health
FROM financial_kpis
QUALIFY year = max(year) OVER ()
