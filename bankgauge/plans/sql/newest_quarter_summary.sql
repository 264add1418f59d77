-- uses: newest_kpis
SELECT bank, year, quarter, revenue_bn, net_income_bn, cost_to_income, npa_ratio_pct, roe_pct,
    npa_health
FROM newest_kpis
